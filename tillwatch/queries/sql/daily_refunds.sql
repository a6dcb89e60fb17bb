-- uses: clean_returns
SELECT return_date AS kpi_date, coalesce(round(fsum(refund_amount), 6), 0) AS refund_amount
FROM clean_returns
WHERE return_date IS NOT NULL
GROUP BY return_date
