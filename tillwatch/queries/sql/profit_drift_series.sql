-- uses: daily_kpis, profit_alerts
SELECT
    kpi_date,
    profit,
    profit_7d_avg,
    kpi_date IN (SELECT alert_date FROM profit_alerts WHERE direction = 'Drop') AS is_drop
FROM daily_kpis
