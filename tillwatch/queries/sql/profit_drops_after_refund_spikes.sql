-- uses: country_alerts
SELECT
    drops.country,
    drops.alert_date,
    drops.z_score AS profit_z_score,
    count(spikes.alert_date) AS spike_count,
    max(spikes.alert_date) AS spike_date,
    arg_max(spikes.severity, spikes.alert_date) AS spike_severity,
    (drops.alert_date - max(spikes.alert_date))::INTEGER AS days_since_spike
FROM country_alerts drops
LEFT JOIN country_alerts spikes
    ON spikes.country = drops.country
    AND spikes.kpi = 'RefundRate'
    AND spikes.alert_date BETWEEN drops.alert_date - 7 AND drops.alert_date
WHERE drops.kpi = 'Profit' AND drops.direction = 'Drop'
GROUP BY drops.country, drops.alert_date, drops.z_score
