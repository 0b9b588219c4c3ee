-- uses: ingest_player_events
WITH RECURSIVE samples AS MATERIALIZED (
    SELECT
        session_id,
        ts,
        round(bytes * 8e0 / (load_time_ms / 1000) / 1000)::BIGINT AS kbps,
        row_number() OVER (PARTITION BY session_id ORDER BY ts, kbps) AS position
    FROM ingest_player_events
    WHERE session_id <> '' AND event_type = 'segment_loaded'
        AND bytes IS NOT NULL AND load_time_ms > 0
),
smoothed AS (
    SELECT *, kbps AS avg_kbps FROM samples WHERE position = 1
    UNION ALL
    SELECT s.*, if(avg_kbps = 0, s.kbps, round(0.7e0 * avg_kbps + 0.3e0 * s.kbps)::BIGINT)
    FROM smoothed AS p
    JOIN samples AS s ON s.session_id = p.session_id AND s.position = p.position + 1
)
SELECT * FROM smoothed
