-- uses: last_day_decisions
SELECT
    date_trunc('hour', ts) AS hour_start,
    count(*) FILTER (action = 'count') AS counted,
    count(*) FILTER (action = 'suppress') AS suppressed,
    count(*) FILTER (action = 'challenge') AS challenged,
    count(*) FILTER (action = 'block') AS blocked
FROM last_day_decisions
GROUP BY ALL
