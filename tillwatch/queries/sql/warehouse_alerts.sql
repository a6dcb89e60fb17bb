-- uses: clean_inventory
WITH rates AS (
    SELECT
        warehouse_clean,
        snapshot_date,
        count(*) AS snapshots,
        100 * count(*) FILTER (is_negative_stock OR is_missing_qty) / count(*) AS rate
    FROM clean_inventory
    WHERE snapshot_date IS NOT NULL
    GROUP BY warehouse_clean, snapshot_date
), scored AS (
    SELECT
        *,
        CASE WHEN count(rate) OVER frame >= 7 AND max(rate) OVER frame - min(rate) OVER frame > 0
            THEN (rate - avg(rate) OVER frame) / stddev_samp(rate) OVER frame
        END AS z
    FROM rates
    WINDOW frame AS (PARTITION BY warehouse_clean ORDER BY snapshot_date ROWS 9 PRECEDING)
)
SELECT
    warehouse_clean,
    snapshot_date AS alert_date,
    snapshots,
    round_even(rate * 100, 0) / 100 AS kpi_value,
    round_even(z * 100, 0) / 100 AS z_score
FROM scored
WHERE abs(z) > 2.0
