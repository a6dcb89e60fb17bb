-- uses: kpi_zscores
SELECT
    kpi_date AS alert_date,
    kpi,
    round_even(kpi_value * 100, 0) / 100 AS kpi_value,
    round_even(z_score * 100, 0) / 100 AS z_score,
    'Spike' AS direction,
    'Medium' AS severity
FROM kpi_zscores
WHERE kpi = 'InventoryInconsistency' AND is_drift
