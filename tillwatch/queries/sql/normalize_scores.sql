-- uses: scoped_candidates
SELECT alert_date, cause, score, probability FROM scoped_candidates WHERE scope IS NULL AND kpi = 'Profit'
