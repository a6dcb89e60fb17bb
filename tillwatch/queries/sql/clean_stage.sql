-- uses: clean_sales, clean_products, clean_inventory, clean_sessions, clean_returns
WITH profile (table_name, column_name, rows_read, rows_written, filled) AS (
    SELECT 'sales_clean', name, (SELECT count(*) FROM invoice_lines), (SELECT count(*) FROM clean_sales), value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_sales) ON COLUMNS(*))
    UNION ALL
    SELECT 'products_clean', name, (SELECT count(*) FROM product_catalog), (SELECT count(*) FROM clean_products), value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_products) ON COLUMNS(*))
    UNION ALL
    SELECT 'inventory_clean', name, (SELECT count(*) FROM stock_counts), (SELECT count(*) FROM clean_inventory), value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_inventory) ON COLUMNS(*))
    UNION ALL
    SELECT 'sessions_clean', name, (SELECT count(*) FROM web_sessions), (SELECT count(*) FROM clean_sessions), value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_sessions) ON COLUMNS(*))
    UNION ALL
    SELECT 'returns_clean', name, (SELECT count(*) FROM return_lines), (SELECT count(*) FROM clean_returns), value
    FROM (UNPIVOT (SELECT count(COLUMNS(*)) FROM clean_returns) ON COLUMNS(*))
)
SELECT * EXCLUDE (filled), rows_read - rows_written AS rows_dropped, rows_written - filled AS null_count
FROM profile
