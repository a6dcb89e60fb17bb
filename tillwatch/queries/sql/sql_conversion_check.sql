-- uses: daily_kpis
-- Values are rounded as they are written in decimal, like Spark's round does.
SELECT
    kpi_date,
    round(rate::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS conversion_rate,
    round(usual::VARCHAR::DECIMAL(38, 20), 3)::DOUBLE AS avg_7d,
    CASE WHEN usual <> 0 THEN round((100 * (rate - usual) / usual)::VARCHAR::DECIMAL(38, 20), 1)::DOUBLE END
        AS pct_vs_7d
FROM (SELECT kpi_date, conversion_rate AS rate, conversion_rate_7d_avg AS usual FROM daily_kpis)
WHERE usual IS NOT NULL
