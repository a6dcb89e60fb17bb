-- uses: scoped_causes
SELECT * RENAME (scope AS country) FROM scoped_causes WHERE scope IS NOT NULL
