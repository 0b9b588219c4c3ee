-- uses: service_calls
SELECT
    'errors' AS alert,
    3 AS hold,
    date_trunc('minute', ts) + to_minutes(ahead) AS m,
    count(*) FILTER (status >= 400) / count(*) AS value
FROM service_calls, range(6) AS r(ahead)
WHERE ts > m - INTERVAL 5 MINUTE AND ts <= m
GROUP BY m
HAVING value > 0.1e0
