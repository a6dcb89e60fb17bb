-- uses: scoped_return_skus
SELECT * RENAME (scope AS country) FROM scoped_return_skus WHERE scope IS NOT NULL
