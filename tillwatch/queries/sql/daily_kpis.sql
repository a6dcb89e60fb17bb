-- uses: daily_sales, daily_refunds, clean_sessions
WITH joined AS (
    SELECT
        daily_sales.*,
        coalesce(refund_amount, 0) AS refund_amount,
        net_revenue - total_cost AS profit,
        CASE WHEN gross_revenue > 0 THEN 100 * profit / gross_revenue END AS profit_margin_pct,
        coalesce(last_value(sessions IGNORE NULLS) OVER (ORDER BY kpi_date), 40 * orders) AS sessions
    FROM daily_sales LEFT JOIN daily_refunds USING (kpi_date) LEFT JOIN clean_sessions ON visit_date = kpi_date
), rates AS (
    SELECT
        *,
        100 * orders / nullif(sessions, 0) AS conversion_rate,
        CASE WHEN gross_revenue > 0 THEN 100 * refund_amount / gross_revenue ELSE 0 END AS refund_rate_pct
    FROM joined
)
SELECT
    *,
    CASE WHEN count(profit) OVER week >= 3 THEN avg(profit) OVER week END AS profit_7d_avg,
    CASE WHEN count(profit) OVER week >= 3 THEN stddev_samp(profit) OVER week END AS profit_7d_std,
    CASE WHEN count(conversion_rate) OVER week >= 3 THEN avg(conversion_rate) OVER week END AS conversion_rate_7d_avg,
    CASE WHEN count(conversion_rate) OVER week >= 3 THEN stddev_samp(conversion_rate) OVER week END
        AS conversion_rate_7d_std,
    CASE WHEN count(refund_rate_pct) OVER week >= 3 THEN avg(refund_rate_pct) OVER week END AS refund_rate_pct_7d_avg,
    CASE WHEN count(refund_rate_pct) OVER week >= 3 THEN stddev_samp(refund_rate_pct) OVER week END
        AS refund_rate_pct_7d_std,
    CASE WHEN count(gross_revenue) OVER week >= 3 THEN avg(gross_revenue) OVER week END AS gross_revenue_7d_avg,
    CASE WHEN count(gross_revenue) OVER week >= 3 THEN stddev_samp(gross_revenue) OVER week END AS gross_revenue_7d_std
FROM rates
WINDOW week AS (ORDER BY kpi_date ROWS 6 PRECEDING)
