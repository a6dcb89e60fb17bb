-- uses: kpi_zscores, daily_kpis
SELECT
    kpi_date AS alert_date,
    kpi,
    round_even(kpi_value * 100, 0) / 100 AS kpi_value,
    round_even(z_score * 100, 0) / 100 AS z_score,
    'Spike' AS direction,
    if(abs(kpi_zscores.z_score) > 3.0, 'High', 'Medium') AS severity
FROM kpi_zscores JOIN daily_kpis USING (kpi_date)
WHERE kpi = 'RefundRate' AND is_drift AND refund_rate_pct > refund_rate_pct_7d_avg
