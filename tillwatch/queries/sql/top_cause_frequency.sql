-- uses: root_causes
SELECT cause, count(*) AS alert_count, round(fsum(probability), 6) / count(*) AS mean_probability
FROM root_causes
WHERE cause_rank = 1
GROUP BY cause
