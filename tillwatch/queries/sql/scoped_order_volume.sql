-- uses: scoped_alert_sales
SELECT
    scope,
    alert_date,
    count(DISTINCT invoice_no) FILTER (is_recent) AS recent_orders,
    count(DISTINCT invoice_no) FILTER (NOT is_recent) / 2 AS baseline_orders,
    baseline_orders > 0 AND 5 * recent_orders < 4 * baseline_orders AS declined
FROM scoped_alert_sales
GROUP BY scope, alert_date
