-- uses: kpi_zscores, daily_kpis
SELECT
    kpi_date AS alert_date,
    kpi,
    round_even(kpi_value * 100, 0) / 100 AS kpi_value,
    round_even(z_score * 100, 0) / 100 AS z_score,
    if(profit < profit_7d_avg, 'Drop', 'Spike') AS direction,
    if(abs(kpi_zscores.z_score) > 3.5, 'High', 'Medium') AS severity
FROM kpi_zscores JOIN daily_kpis USING (kpi_date)
WHERE kpi = 'Profit' AND is_drift
