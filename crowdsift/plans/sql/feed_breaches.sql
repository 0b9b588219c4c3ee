-- uses: stream_feed_health
SELECT 'malformed_messages' AS alert, 1 AS hold, minute AS m, malformed_rate AS value
FROM stream_feed_health WHERE malformed_rate > 0.01e0
UNION ALL
SELECT 'missing_fields', 2, minute, incomplete_rate
FROM stream_feed_health WHERE incomplete_rate > 0.02e0
UNION ALL
SELECT 'overload', 1, minute, events_per_second
FROM stream_feed_health WHERE events_per_second > 15000
