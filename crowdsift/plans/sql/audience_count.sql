-- uses: report_time, score_sessions
WITH latest AS (
    SELECT *
    FROM score_sessions, report_time
    WHERE window_start + INTERVAL 5 MINUTE BETWEEN t - INTERVAL 24 HOUR AND t
    QUALIFY row_number() OVER (PARTITION BY channel_id, session_id ORDER BY window_start DESC) = 1
)
SELECT
    channel_id,
    count(*) AS raw_viewers,
    count(*) FILTER (action = 'count') AS counted,
    count(*) FILTER (action = 'suppress') AS suppressed,
    count(*) FILTER (action = 'challenge') AS challenged,
    count(*) FILTER (action = 'block') AS blocked,
    counted + floor(challenged * 0.7e0)::BIGINT AS adjusted_viewers,
    round(avg(round(score * 1000))) / 1000 AS avg_risk_score
FROM latest
GROUP BY channel_id
