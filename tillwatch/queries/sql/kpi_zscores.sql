-- uses: daily_kpis, inventory_daily_kpis
WITH readings (kpi, kpi_date, kpi_value, frame_rows, threshold) AS (
    SELECT 'Profit', kpi_date, profit, 14, 2.5 FROM daily_kpis
    UNION ALL SELECT 'ConversionRate', kpi_date, conversion_rate, 14, 2.0 FROM daily_kpis
    UNION ALL SELECT 'RefundRate', kpi_date, refund_rate_pct, 14, 2.2 FROM daily_kpis
    UNION ALL SELECT 'InventoryInconsistency', kpi_date, inconsistency_rate_pct, 10, 2.0 FROM inventory_daily_kpis
)
SELECT
    kpi,
    kpi_date,
    kpi_value,
    CASE WHEN count(kpi_value) OVER frame >= 7 THEN avg(kpi_value) OVER frame END AS frame_mean,
    CASE WHEN count(kpi_value) OVER frame >= 7 THEN stddev_samp(kpi_value) OVER frame END AS frame_std,
    CASE WHEN count(kpi_value) OVER frame >= 7 AND max(kpi_value) OVER frame - min(kpi_value) OVER frame > 0
        THEN (kpi_value - avg(kpi_value) OVER frame) / stddev_samp(kpi_value) OVER frame
    END AS z_score,
    coalesce(abs(z_score) > threshold, false) AS is_drift
FROM readings
WINDOW frame AS (PARTITION BY kpi ORDER BY kpi_date ROWS frame_rows - 1 PRECEDING)
