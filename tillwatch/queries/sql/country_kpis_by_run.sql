-- uses: clean_sales, clean_products, country_returns
-- The country KPIs twice: from the rows that were loaded on time, and from all rows.
WITH sold AS (
    SELECT
        run,
        country,
        sale_date AS kpi_date,
        coalesce(round(fsum(line_revenue_abs), 6), 0) AS gross_revenue,
        coalesce(round(fsum(line_revenue), 6), 0) AS net_revenue,
        coalesce(round(fsum(quantity_abs * coalesce(cost_price, unit_price * 0.55)), 6), 0) AS total_cost,
        count(DISTINCT invoice_no) AS orders
    FROM (SELECT *, unnest(['on_time', 'complete']) AS run FROM clean_sales) LEFT JOIN clean_products USING (stock_code)
    WHERE country IS NOT NULL AND sale_date IS NOT NULL AND (run = 'complete' OR loaded_at::DATE <= sale_date + 1)
    GROUP BY run, country, sale_date
), refunded AS (
    SELECT run, country, return_date AS kpi_date, round(fsum(refund_amount), 6) AS amount
    FROM (SELECT *, unnest(['on_time', 'complete']) AS run FROM country_returns)
    WHERE run = 'complete' OR loaded_at::DATE <= return_date + 1
    GROUP BY run, country, return_date
), rates AS (
    SELECT
        sold.*,
        coalesce(amount, 0) AS refund_amount,
        net_revenue - total_cost AS profit,
        CASE WHEN gross_revenue > 0 THEN 100 * refund_amount / gross_revenue ELSE 0 END AS refund_rate_pct
    FROM sold LEFT JOIN refunded USING (run, country, kpi_date)
)
SELECT
    *,
    CASE WHEN count(profit) OVER week >= 3 THEN avg(profit) OVER week END AS profit_7d_avg,
    CASE WHEN count(refund_rate_pct) OVER week >= 3 THEN avg(refund_rate_pct) OVER week END AS refund_rate_pct_7d_avg
FROM rates
WINDOW week AS (PARTITION BY run, country ORDER BY kpi_date ROWS 6 PRECEDING)
