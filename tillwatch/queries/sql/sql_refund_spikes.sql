-- uses: daily_kpis
-- Values are rounded as they are written in decimal, like Spark's round does.
SELECT
    kpi_date,
    round(rate::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS refund_rate_pct,
    round(usual::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS avg_7d,
    round(refund_amount::VARCHAR::DECIMAL(38, 20), 2)::DOUBLE AS refund_amount
FROM (
    SELECT *, refund_rate_pct AS rate, refund_rate_pct_7d_avg AS usual, refund_rate_pct_7d_std AS spread FROM daily_kpis
)
WHERE spread > 0 AND rate - usual > 2 * spread
