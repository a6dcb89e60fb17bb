-- uses: root_causes, dedupe_alerts
SELECT (row_number() OVER (ORDER BY alert_no, cause_rank))::INTEGER AS row_no, root_causes.*
FROM root_causes JOIN dedupe_alerts USING (alert_date, kpi)
QUALIFY row_no <= 25
