-- uses: logged_requests, ingest_player_events
WITH claims AS (
    SELECT
        channel_id, session_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
        avg(try_cast(cmcd['mtp'] AS DOUBLE)) AS claimed_kbps
    FROM logged_requests
    WHERE regexp_full_match(cmcd['mtp'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        AND isfinite(try_cast(cmcd['mtp'] AS DOUBLE))
    GROUP BY ALL
),
loads AS (
    SELECT
        channel_id, session_id, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
        sum(bytes) * 8 / sum(load_time_ms) AS measured_kbps
    FROM ingest_player_events
    WHERE event_type = 'segment_loaded' AND bytes IS NOT NULL AND load_time_ms > 0
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN measured_kbps IS NULL THEN 'unverified'
        WHEN claimed_kbps BETWEEN measured_kbps / 3 AND measured_kbps * 3 THEN 'consistent'
        ELSE 'inconsistent'
    END AS verdict
FROM claims LEFT JOIN loads USING (channel_id, session_id, window_start)
