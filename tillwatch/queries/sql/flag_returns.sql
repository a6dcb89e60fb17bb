SELECT *, coalesce(quantity < 0 OR invoice_no LIKE 'C%', false) AS is_return
FROM (
    SELECT regexp_replace(invoice_no, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS invoice_no, quantity
    FROM invoice_lines
)
