-- uses: scoped_return_skus
SELECT * EXCLUDE (scope) FROM scoped_return_skus WHERE scope IS NULL
