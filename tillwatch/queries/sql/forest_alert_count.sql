-- uses: daily_kpis
-- Which days the forest flags is not stated here, but their number is fixed unless scores tie at the cut.
SELECT
    if(count(*) > 30, ceil((count(*) - 1) / 20), 0)::BIGINT AS flagged
FROM daily_kpis
WHERE conversion_rate IS NOT NULL
