-- uses: clean_returns
WITH products AS (
    SELECT strftime(return_date, '%Y-%m') AS year_month, stock_code, fsum(refund_amount)::DECIMAL(24, 6) AS amount
    FROM clean_returns
    WHERE return_date IS NOT NULL
    GROUP BY year_month, stock_code
    HAVING amount > 0
), ranked AS (
    SELECT
        *,
        row_number() OVER largest_first AS place,
        2 * sum(amount) OVER largest_first >= sum(amount) OVER (PARTITION BY year_month) AS reaches_half
    FROM products
    WINDOW largest_first AS (PARTITION BY year_month ORDER BY amount DESC, stock_code)
)
SELECT
    year_month,
    count(*) AS sku_count,
    sum(amount)::DOUBLE AS refund_amount,
    arg_min(stock_code, place) AS top_stock_code,
    (sum(amount) FILTER (place <= 5))::DOUBLE / sum(amount)::DOUBLE AS top5_share,
    min(place) FILTER (reaches_half) AS skus_for_half
FROM ranked
GROUP BY year_month
