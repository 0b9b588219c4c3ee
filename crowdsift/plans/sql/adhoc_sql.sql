-- uses: report_time, logged_requests
WITH watching AS (
    SELECT
        *,
        NOT EXISTS (SELECT 1 FROM player_beacons WHERE session_id = r.session_id) AS silent,
        session_id IN (SELECT session_id FROM decision_log WHERE action <> 'count') AS caught
    FROM logged_requests AS r, report_time
    WHERE ts BETWEEN t - INTERVAL 24 HOUR AND t
)
SELECT
    channel_id,
    count(DISTINCT session_id) AS sessions,
    count(DISTINCT session_id) FILTER (silent) AS silent_sessions,
    count(DISTINCT session_id) FILTER (silent AND NOT caught) AS silent_and_uncaught
FROM watching
GROUP BY channel_id
