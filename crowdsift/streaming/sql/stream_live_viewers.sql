-- uses: report_time, logged_requests, stream_active_enforcements
SELECT
    r.channel_id,
    count(DISTINCT session_id) AS raw_count,
    count(DISTINCT session_id) FILTER (action = 'suppress') AS suppressed,
    count(DISTINCT session_id) FILTER (action = 'challenge') AS challenged,
    count(DISTINCT session_id) FILTER (action = 'block') AS blocked,
    raw_count - suppressed - challenged - blocked AS counted,
    counted + floor(challenged * 0.7e0)::BIGINT AS adjusted_count,
    max(r.ts) AS last_updated
FROM logged_requests AS r LEFT JOIN stream_active_enforcements USING (session_id), report_time
WHERE r.ts > t - INTERVAL 5 MINUTE AND r.ts <= t
GROUP BY r.channel_id
