-- uses: daily_kpis
-- Values are rounded as they are written in decimal, like Spark's round does.
SELECT
    kpi_date,
    round(profit::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS profit,
    round(profit_margin_pct::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS margin_pct,
    round(gross_revenue::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS gross_revenue,
    round(refund_amount::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS refunds
FROM daily_kpis
