-- uses: supplier_kpi_values
SELECT
    supplier_clean,
    year_week,
    metric,
    metric_value,
    CASE WHEN count(metric_value) OVER frame >= 7 AND max(metric_value) OVER frame - min(metric_value) OVER frame > 1e-9
        THEN (metric_value - avg(metric_value) OVER frame) / stddev_samp(metric_value) OVER frame
    END AS z_score,
    if(z_score < 0, 'Drop', 'Spike') AS direction
FROM supplier_kpi_values
WHERE metric <> 'orders'
WINDOW frame AS (PARTITION BY supplier_clean, metric ORDER BY year_week ROWS 13 PRECEDING)
QUALIFY abs(z_score) > 2.5
