-- uses: country_daily_kpis
WITH scored AS (
    SELECT
        country,
        frame_rows,
        CASE WHEN count(profit) OVER frame >= 7 AND max(profit) OVER frame - min(profit) OVER frame > 0
            THEN (profit - avg(profit) OVER frame) / stddev_samp(profit) OVER frame
        END AS z
    FROM (SELECT *, unnest([7, 10, 14, 28]) AS frame_rows FROM country_daily_kpis)
    WINDOW frame AS (PARTITION BY frame_rows, country ORDER BY kpi_date ROWS frame_rows - 1 PRECEDING)
)
SELECT
    frame_rows,
    threshold_tenths,
    count(z) AS scored_rows,
    count(*) FILTER (abs(z) > threshold_tenths / 10) AS alert_count,
    count(DISTINCT country) FILTER (abs(z) > threshold_tenths / 10) AS countries_alerted
FROM (SELECT *, unnest([20, 22, 25, 30, 35]) AS threshold_tenths FROM (SELECT unnest([7, 10, 14, 28]) AS frame_rows))
LEFT JOIN scored USING (frame_rows)
GROUP BY frame_rows, threshold_tenths
