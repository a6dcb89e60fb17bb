SELECT *
FROM invoice_lines
WHERE isfinite(unit_price) AND (unit_price > 0 OR (unit_price = 0 AND quantity IS DISTINCT FROM 0))
