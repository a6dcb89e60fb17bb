-- Every text in a numeric column that spells a finite number, and its bigint if it is whole.
WITH texts AS (
    SELECT customer_id AS text FROM invoice_lines
    UNION SELECT on_hand_qty FROM stock_counts
    UNION SELECT sessions FROM web_sessions
    UNION SELECT unique_visitors FROM web_sessions
), stripped AS (
    SELECT text, regexp_replace(text, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS bare FROM texts
)
SELECT
    text,
    TRY_CAST(bare AS DOUBLE) AS number,
    CASE WHEN number = floor(number) THEN TRY_CAST(TRY_CAST(bare AS DECIMAL(38, 0)) AS BIGINT) END AS whole
FROM stripped
WHERE regexp_full_match(bare, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST(bare AS DOUBLE))
