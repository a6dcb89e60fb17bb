-- uses: scoped_causes
SELECT * EXCLUDE (scope) FROM scoped_causes WHERE scope IS NULL AND kpi = 'Profit'
