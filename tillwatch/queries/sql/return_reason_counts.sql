-- uses: clean_returns
SELECT return_reason_clean, count(*) AS return_count FROM clean_returns GROUP BY ALL
