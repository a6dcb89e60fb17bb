-- uses: clean_sales, clean_returns
WITH credits AS (
    SELECT invoice_no, stock_code, count(*) AS lines, coalesce(round(fsum(line_revenue_abs), 6), 0) AS amount
    FROM clean_sales
    WHERE quantity < 0 AND unit_price > 0 AND invoice_no IS NOT NULL
    GROUP BY 1, 2
), refunds AS (
    SELECT
        regexp_replace(invoice_no, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS invoice_no,
        stock_code,
        count(*) AS lines,
        coalesce(round(fsum(refund_amount), 6), 0) AS amount
    FROM clean_returns
    WHERE invoice_no IS NOT NULL
    GROUP BY 1, 2
)
SELECT
    invoice_no,
    stock_code,
    coalesce(credits.lines, 0) AS credit_lines,
    coalesce(refunds.lines, 0) AS refund_rows,
    coalesce(credits.amount, 0) AS credited_amount,
    coalesce(refunds.amount, 0) AS refunded_amount,
    CASE
        WHEN refund_rows = 0 THEN 'not_refunded'
        WHEN credit_lines = 0 THEN 'no_credit_line'
        WHEN round(abs(credited_amount - refunded_amount), 6) > 0.005 THEN 'amount_differs'
        ELSE 'matched'
    END AS status
FROM credits FULL JOIN refunds USING (invoice_no, stock_code)
