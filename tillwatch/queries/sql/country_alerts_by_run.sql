-- uses: country_kpis_by_run
WITH readings (run, country, kpi_date, kpi, value, average) AS (
    SELECT run, country, kpi_date, 'Profit', profit, profit_7d_avg FROM country_kpis_by_run
    UNION ALL
    SELECT run, country, kpi_date, 'RefundRate', refund_rate_pct, refund_rate_pct_7d_avg FROM country_kpis_by_run
), scored AS (
    SELECT
        *,
        CASE WHEN count(value) OVER frame >= 7 AND max(value) OVER frame - min(value) OVER frame > 0
            THEN (value - avg(value) OVER frame) / stddev_samp(value) OVER frame
        END AS z
    FROM readings
    WINDOW frame AS (PARTITION BY run, country, kpi ORDER BY kpi_date ROWS 13 PRECEDING)
)
SELECT
    run,
    country,
    kpi_date AS alert_date,
    kpi,
    round_even(value * 100, 0) / 100 AS kpi_value,
    round_even(z * 100, 0) / 100 AS z_score,
    if(value < average, 'Drop', 'Spike') AS direction,
    if(abs(z) > if(kpi = 'Profit', 3.5, 3.0), 'High', 'Medium') AS severity
FROM scored
WHERE if(kpi = 'Profit', abs(z) > 2.5, abs(z) > 2.2 AND value > average)
