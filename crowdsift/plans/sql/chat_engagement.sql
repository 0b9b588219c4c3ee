-- uses: logged_requests
SELECT
    channel_id,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    count(DISTINCT session_id) AS viewers,
    count(*) - count(session_id) AS messages,
    messages / 5 AS chat_msg_rate,
    count(DISTINCT nullif(user_id, '')) AS unique_chatters,
    unique_chatters / nullif(viewers, 0) AS chatters_per_viewer
FROM (
    SELECT channel_id, ts, session_id FROM logged_requests
    UNION ALL BY NAME
    SELECT channel_id, ts, user_id FROM chat_events
    WHERE channel_id <> '' AND event_type = 'message'
)
GROUP BY channel_id, window_start
