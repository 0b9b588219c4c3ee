-- uses: requests=logged_requests, tumbling_windows, ingest_player_events
WITH marks AS (
    SELECT
        *,
        time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
        CASE WHEN event_type = 'stall_start' AND lead(event_type) OVER in_order = 'stall_end'
            THEN (epoch_us(lead(ts) OVER in_order) - epoch_us(ts)) / 1000 END AS stalled
    FROM ingest_player_events
    WINDOW in_order AS (
        PARTITION BY channel_id, session_id, event_type IN ('stall_start', 'stall_end')
        ORDER BY ts, event_type DESC
    )
),
played AS (
    SELECT
        channel_id, session_id, window_start,
        count(*) AS events, count(stalled) AS stops, sum(stalled) AS stopped
    FROM marks
    GROUP BY ALL
),
fetched AS (
    SELECT channel_id, session_id, window_start, count(*) AS requests
    FROM tumbling_windows
    GROUP BY ALL
)
SELECT
    fetched.*,
    coalesce(events, 0) AS player_events,
    coalesce(stops, 0) AS stalls,
    coalesce(stopped, 0) AS stall_ms,
    (
        SELECT first(outcome ORDER BY ts DESC, list_position(['fail', 'unsolved', 'pass'], outcome))
        FROM edge_challenges
        WHERE session_id = fetched.session_id AND ts < fetched.window_start + INTERVAL 5 MINUTE
    ) AS last_outcome
FROM fetched LEFT JOIN played USING (channel_id, session_id, window_start)
