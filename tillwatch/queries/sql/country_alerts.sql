-- uses: country_alerts_by_run
SELECT * EXCLUDE (run) FROM country_alerts_by_run WHERE run = 'complete'
