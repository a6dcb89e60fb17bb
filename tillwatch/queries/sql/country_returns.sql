-- uses: clean_returns
SELECT * REPLACE (regexp_replace(country, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS country)
FROM clean_returns
