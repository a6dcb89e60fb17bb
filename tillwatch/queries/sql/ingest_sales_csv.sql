WITH records AS (
    SELECT
        record_id,
        regexp_full_match(raw_line || ',', '(("([^"]|"")*"|[^",\r\n]*),){8}') AS accepted,
        regexp_extract_all(raw_line || ',', '("(?:[^"]|"")*"|[^",\r\n]*),', 1) AS quoted
    FROM invoice_csv
    WHERE raw_line NOT IN ('', 'InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country')
), unquoted AS (
    SELECT *, [if(f LIKE '"%', replace(f[2:-2], '""', '"'), f) FOR f IN quoted IF accepted] AS plain FROM records
), texts AS (
    SELECT
        *,
        [if(f IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None'), NULL, f) FOR f IN plain] AS text,
        [regexp_replace(f, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') FOR f IN plain] AS bare
    FROM unquoted
), numbers AS (
    SELECT *, [if(regexp_full_match(f, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?'), f, NULL) FOR f IN bare] AS number
    FROM texts
)
SELECT
    record_id,
    accepted,
    text[1] AS invoice_no,
    text[2] AS stock_code,
    text[3] AS description,
    if(TRY_CAST(number[4] AS DOUBLE) % 1 = 0, TRY_CAST(number[4] AS BIGINT), NULL) AS quantity,
    if(strftime(TRY_CAST(text[5] AS TIMESTAMP), '%Y-%m-%d %H:%M:%S') = text[5], TRY_CAST(text[5] AS TIMESTAMP), NULL)
        AS invoice_date,
    if(isfinite(TRY_CAST(number[6] AS DOUBLE)), TRY_CAST(number[6] AS DOUBLE), NULL) AS unit_price,
    if(TRY_CAST(number[7] AS DOUBLE) % 1 = 0, TRY_CAST(number[7] AS BIGINT), NULL) AS customer_id,
    text[8] AS country
FROM numbers
