SELECT
    table_name,
    ts::DATE AS dt,
    count(*) AS row_count,
    count(DISTINCT entity) AS entities,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (
    SELECT 'cdn_log' AS table_name, ts, channel_id AS entity FROM cdn_log
    UNION ALL SELECT 'chat_events', ts, channel_id FROM chat_events
    UNION ALL SELECT 'edge_challenges', ts, session_id FROM edge_challenges
    UNION ALL SELECT 'decision_log', ts, channel_id FROM decision_log
)
GROUP BY ALL
