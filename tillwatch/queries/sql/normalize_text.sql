SELECT
    regexp_replace(invoice_no, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS invoice_no,
    upper(replace(
        regexp_replace(coalesce(stock_code, 'NAN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
    )) AS stock_code,
    upper(replace(
        regexp_replace(coalesce(description, 'UNKNOWN'), '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g'), 'ß', 'ss'
    )) AS description,
    regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country,
    invoice_lines.stock_code AS raw_stock_code
FROM invoice_lines
