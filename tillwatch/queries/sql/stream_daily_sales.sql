-- uses: daily_sales, profit_alerts
SELECT daily_sales.*, net_revenue - total_cost AS profit, direction AS drift_direction
FROM daily_sales LEFT JOIN profit_alerts ON alert_date = kpi_date
