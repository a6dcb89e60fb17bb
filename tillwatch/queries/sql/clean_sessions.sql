-- uses: spelled_numbers
WITH counted AS (
    SELECT visit_date, visits.number AS sessions, visitors.number AS unique_visitors, channel, device
    FROM web_sessions
    LEFT JOIN spelled_numbers visits ON visits.text = sessions
    LEFT JOIN spelled_numbers visitors ON visitors.text = unique_visitors
)
SELECT
    visit_date,
    coalesce(
        (SELECT arg_max(sessions, visit_date) FROM counted WHERE visit_date <= today.visit_date),
        (SELECT arg_min(sessions, visit_date) FROM counted)
    ) AS sessions,
    coalesce(
        (SELECT arg_max(unique_visitors, visit_date) FROM counted WHERE visit_date <= today.visit_date),
        (SELECT arg_min(unique_visitors, visit_date) FROM counted)
    ) AS unique_visitors,
    channel,
    device,
    CASE channel
        WHEN 'organic' THEN 'Organic'
        WHEN 'PAID' THEN 'Paid Search'
        ELSE coalesce(channel, 'Unknown')
    END AS channel_clean,
    list_aggregate(
        [upper(run[1]) || lower(run[2:])
            FOR run IN regexp_extract_all(coalesce(device, 'Unknown'), '[\p{Lu}\p{Ll}\p{Lt}]+|(?s:.)|^')],
        'string_agg', ''
    ) AS device_clean
FROM counted today
