-- uses: root_causes
SELECT alert_date, kpi, cause, probability
FROM root_causes SEMI JOIN (SELECT * FROM alert_requests WHERE severity = 'High') USING (alert_date, kpi)
WHERE cause_rank = 1
