-- uses: ingest_player_events, load_decision_feeds, valid_orders
WITH stored(feed, ts, kind, entity) AS (
    SELECT 'player_beacons', ts, event_type, session_id FROM ingest_player_events
    UNION ALL SELECT 'chat_events', ts, event_type, user_id FROM chat_events
    UNION ALL SELECT 'edge_challenges', ts, outcome, session_id FROM edge_challenges
    UNION ALL SELECT 'decision_messages', ts, action, session_id FROM load_decision_feeds
    UNION ALL SELECT 'enforcement_actions', ts, action, session_id FROM valid_orders
),
given(feed, total) AS (
    SELECT 'player_beacons', count(*) FROM player_beacons
    UNION ALL SELECT 'decision_messages', count(*) FROM decision_messages
    UNION ALL SELECT 'enforcement_actions', count(*) FROM enforcement_actions
)
SELECT
    feed,
    'stored' AS status,
    ts::DATE AS dt,
    coalesce(kind, '') AS kind,
    count(*) AS row_count,
    count(DISTINCT nullif(entity, '')) AS entities,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM stored
GROUP BY 1, 2, 3, 4
UNION ALL BY NAME
SELECT given.feed, 'quarantined' AS status, total - count(stored.feed) AS row_count
FROM given LEFT JOIN stored ON given.feed = stored.feed
GROUP BY given.feed, total
HAVING row_count > 0
