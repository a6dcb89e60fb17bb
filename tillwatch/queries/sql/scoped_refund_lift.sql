-- uses: scoped_alerts, country_returns
SELECT
    scope,
    alert_date,
    coalesce(round(fsum(if(return_date >= alert_date - 7, refund_amount, 0)), 6), 0) AS recent_refunds,
    coalesce(round(fsum(if(return_date < alert_date - 7, refund_amount, 0)), 6), 0) AS baseline_refunds,
    CASE
        WHEN baseline_refunds > 0 THEN (recent_refunds - baseline_refunds) / baseline_refunds
        WHEN recent_refunds > 0 THEN 1
        ELSE 0
    END AS lift
FROM scoped_alerts
LEFT JOIN (SELECT *, unnest(list_distinct([country]) || [NULL]) AS part_of FROM country_returns)
    ON part_of IS NOT DISTINCT FROM scope AND return_date BETWEEN alert_date - 21 AND alert_date
WHERE kpi = 'Profit'
GROUP BY scope, alert_date
