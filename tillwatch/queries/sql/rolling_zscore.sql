-- uses: daily_sales
SELECT
    kpi_date,
    gross_revenue,
    CASE WHEN count(*) OVER frame >= 7 THEN avg(gross_revenue) OVER frame END AS frame_mean,
    CASE WHEN count(*) OVER frame >= 7 THEN stddev_samp(gross_revenue) OVER frame END AS frame_std,
    (gross_revenue - frame_mean) / nullif(frame_std, 0) AS z_score,
    coalesce(abs(z_score) > 2.5, false) AS is_drift
FROM daily_sales
WINDOW frame AS (ORDER BY kpi_date ROWS 13 PRECEDING)
