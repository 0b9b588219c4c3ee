-- uses: parsed_requests
SELECT
    date_trunc('minute', received_at) AS minute,
    count(*) AS messages,
    messages / 60 AS events_per_second,
    count(*) FILTER (reject_reason = 'malformed') / messages AS malformed_rate,
    count(*) FILTER (reject_reason <> 'malformed') / messages AS incomplete_rate
FROM parsed_requests
GROUP BY 1
