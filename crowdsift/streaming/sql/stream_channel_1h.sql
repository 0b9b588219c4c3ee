SELECT
    channel_id,
    date_trunc('hour', ts) AS window_start,
    count(DISTINCT session_id) AS unique_viewers,
    count(*) AS total_requests,
    avg(score) AS avg_risk_score,
    count(*) FILTER (action = 'count') AS counted,
    count(*) FILTER (action = 'suppress') AS suppressed,
    count(*) FILTER (action = 'challenge') AS challenged,
    count(*) FILTER (action = 'block') AS blocked
FROM decision_log
GROUP BY ALL
