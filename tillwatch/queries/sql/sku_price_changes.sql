-- uses: clean_sales
SELECT
    *,
    lag(sale_date) OVER product AS previous_date,
    lag(median_price) OVER product AS previous_price,
    100 * (median_price - previous_price) / previous_price AS change_pct
FROM (
    SELECT stock_code, sale_date, count(*) AS line_count, median(unit_price) AS median_price
    FROM clean_sales
    WHERE sale_date IS NOT NULL AND quantity > 0 AND unit_price > 0
    GROUP BY stock_code, sale_date
)
WINDOW product AS (PARTITION BY stock_code ORDER BY sale_date)
QUALIFY abs(median_price - previous_price) > 1e-9
