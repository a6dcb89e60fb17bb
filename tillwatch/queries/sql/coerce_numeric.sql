-- uses: spelled_numbers
SELECT whole AS customer_id, invoice_lines.customer_id AS raw_customer_id
FROM invoice_lines LEFT JOIN spelled_numbers ON text = customer_id
