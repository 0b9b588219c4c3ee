-- uses: report_time
SELECT
    table_name,
    CASE
        WHEN table_name <> 'decision_log' THEN if(ts <= t - INTERVAL 90 DAY, 'expired', 'hot')
        WHEN ts <= t - INTERVAL 7 YEAR THEN 'expired'
        WHEN ts <= t - INTERVAL 6 MONTH THEN 'cold'
        ELSE 'hot'
    END AS tier,
    count(*) AS row_count,
    min(ts) AS oldest_ts,
    max(ts) AS newest_ts
FROM report_time, (
    SELECT 'cdn_log' AS table_name, ts FROM cdn_log
    UNION ALL SELECT 'player_beacons', ts FROM player_beacons
    UNION ALL SELECT 'chat_events', ts FROM chat_events
    UNION ALL SELECT 'edge_challenges', ts FROM edge_challenges
    UNION ALL SELECT 'decision_log', ts FROM decision_log
)
GROUP BY ALL
