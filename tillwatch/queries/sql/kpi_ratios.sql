-- uses: daily_kpis
SELECT
    *,
    net_revenue - total_cost AS profit,
    CASE WHEN gross_revenue > 0 THEN 100 * profit / gross_revenue END AS profit_margin_pct,
    100 * orders / nullif(sessions, 0) AS conversion_rate,
    CASE WHEN gross_revenue > 0 THEN 100 * refund_amount / gross_revenue ELSE 0 END AS refund_rate_pct
FROM (
    SELECT
        strftime(kpi_date, '%Y-%m') AS year_month,
        sum(orders)::BIGINT AS orders,
        round(fsum(COLUMNS(['gross_revenue', 'net_revenue', 'total_cost', 'refund_amount', 'sessions'])), 6)
    FROM daily_kpis
    GROUP BY year_month
)
