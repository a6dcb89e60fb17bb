-- uses: country_kpis_by_run
SELECT * EXCLUDE (run) FROM country_kpis_by_run WHERE run = 'complete'
