-- uses: last_day_decisions
SELECT
    count(*) AS total_decisions,
    count(DISTINCT session_id) AS unique_sessions,
    count(DISTINCT channel_id) AS active_channels,
    count(*) FILTER (action = 'count') AS counted,
    count(*) FILTER (action = 'suppress') AS suppressed,
    count(*) FILTER (action = 'challenge') AS challenged,
    count(*) FILTER (action = 'block') AS blocked,
    round(avg(thousandths)) / 1000 AS avg_score,
    round(round(quantile_cont(thousandths, 0.95), 2)) / 1000 AS p95_score
FROM last_day_decisions
