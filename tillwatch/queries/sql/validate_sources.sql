-- uses: drop_junk_lines, spelled_numbers
WITH failures AS (
    SELECT
        'invoice_lines' AS source_table,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM drop_junk_lines) AS junk_line,
        count(*) - count(invoice_date) AS no_date,
        count(*) - count(stock_code) AS no_code,
        count(customer_id) - count(whole) AS bad_number,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM invoice_lines)) AS repeat
    FROM invoice_lines LEFT JOIN spelled_numbers ON text = customer_id
    UNION ALL BY NAME
    SELECT
        'product_catalog' AS source_table,
        count(*) AS total_rows,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM product_catalog)) AS repeat
    FROM product_catalog
    UNION ALL BY NAME
    SELECT
        'return_lines' AS source_table,
        count(*) AS total_rows,
        count(*) - count(invoice_date) AS no_date,
        count(*) - count(stock_code) AS no_code,
        count(*) - count(*) FILTER (isfinite(refund_amount)) AS no_amount,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM return_lines)) AS repeat
    FROM return_lines
    UNION ALL BY NAME
    SELECT
        'stock_counts' AS source_table,
        count(*) AS total_rows,
        count(*) - count(snapshot_date) AS no_date,
        count(*) - count(stock_code) AS no_code,
        count(on_hand_qty) - count(number) AS bad_number,
        count(*) - (SELECT count(*) FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM stock_counts)) AS repeat
    FROM stock_counts LEFT JOIN spelled_numbers ON text = on_hand_qty
    UNION ALL BY NAME
    SELECT
        'web_sessions' AS source_table,
        count(*) AS total_rows,
        count(*) FILTER (sessions IS DISTINCT FROM visits.text OR unique_visitors IS DISTINCT FROM visitors.text)
            AS bad_number
    FROM web_sessions
    LEFT JOIN spelled_numbers visits ON visits.text = sessions
    LEFT JOIN spelled_numbers visitors ON visitors.text = unique_visitors
)
SELECT source_table, check_name, total_rows, failed_rows
FROM failures UNPIVOT (failed_rows FOR check_name IN (junk_line, no_date, no_code, bad_number, no_amount, repeat))
