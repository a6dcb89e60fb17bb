-- uses: scoped_alerts, scoped_candidates
SELECT
    a.*,
    (row_number() OVER (PARTITION BY a.scope, a.alert_date, a.kpi ORDER BY probability DESC, ordinal))::INTEGER
        AS cause_rank,
    cause,
    probability
FROM scoped_alerts a
JOIN scoped_candidates c ON c.scope IS NOT DISTINCT FROM a.scope AND c.alert_date = a.alert_date AND c.kpi = a.kpi
QUALIFY cause_rank <= 4
