-- uses: scoped_return_reasons
SELECT * EXCLUDE (scope) FROM scoped_return_reasons WHERE scope IS NULL
