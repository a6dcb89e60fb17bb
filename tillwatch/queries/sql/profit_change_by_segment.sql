-- uses: dedupe_alerts, sales_by_segment
SELECT
    alert_date,
    dimension,
    segment,
    coalesce(round(fsum(if(sale_date >= alert_date - 7, line_revenue - line_cost, 0)), 6), 0) / 8 AS recent_profit,
    coalesce(round(fsum(if(sale_date < alert_date - 7, line_revenue - line_cost, 0)), 6), 0) / 14 AS baseline_profit,
    recent_profit - baseline_profit AS profit_change
FROM dedupe_alerts JOIN sales_by_segment ON sale_date BETWEEN alert_date - 21 AND alert_date
WHERE kpi = 'Profit' AND dimension <> 'all'
GROUP BY alert_date, dimension, segment
