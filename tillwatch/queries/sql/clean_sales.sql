-- uses: drop_junk_lines, spelled_numbers
WITH standard AS (
    SELECT
        regexp_replace(invoice_no, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS invoice_no,
        upper(replace(
            regexp_replace(coalesce(stock_code, 'NAN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
        )) AS stock_code,
        upper(replace(
            regexp_replace(coalesce(description, 'UNKNOWN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
        )) AS description,
        quantity,
        invoice_date,
        unit_price,
        whole AS customer_id,
        regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country,
        loaded_at
    FROM drop_junk_lines LEFT JOIN spelled_numbers ON text = customer_id
)
SELECT
    *,
    coalesce(quantity < 0 OR invoice_no LIKE 'C%', false) AS is_return,
    abs(quantity) AS quantity_abs,
    quantity * unit_price AS line_revenue,
    abs(quantity) * unit_price AS line_revenue_abs,
    invoice_date::DATE AS sale_date,
    strftime(invoice_date, '%Y-%W') AS year_week,
    strftime(invoice_date, '%Y-%m') AS year_month
FROM standard
