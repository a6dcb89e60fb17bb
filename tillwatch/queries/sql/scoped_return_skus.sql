-- uses: scoped_alert_sales
SELECT
    scope,
    alert_date,
    (row_number() OVER (PARTITION BY scope, alert_date ORDER BY return_amount DESC, stock_code))::INTEGER AS sku_rank,
    stock_code,
    return_amount
FROM (
    SELECT scope, alert_date, stock_code, coalesce(round(fsum(line_revenue_abs), 6), 0) AS return_amount
    FROM scoped_alert_sales
    WHERE is_recent AND is_return
    GROUP BY scope, alert_date, stock_code
)
QUALIFY sku_rank <= 5
