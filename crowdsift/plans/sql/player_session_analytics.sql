-- uses: ingest_player_events, throughput_ewma
WITH events AS (
    SELECT
        *,
        min(ts) OVER (PARTITION BY session_id) AS start,
        epoch_us(ts) - epoch_us(start) AS elapsed
    FROM ingest_player_events
    WHERE session_id <> ''
),
minutes AS (
    SELECT DISTINCT
        session_id, elapsed // 60000000 + 1 AS minute_no, start + to_minutes(minute_no) AS cutoff
    FROM events
)
SELECT
    m.session_id,
    minute_no,
    count(*) AS total_events,
    max(elapsed) // 1000 AS elapsed_ms,
    last(playhead_s ORDER BY ts, playhead_s) FILTER (playhead_s IS NOT NULL) AS playhead_s,
    last(buffer_len_ms ORDER BY ts, buffer_len_ms) FILTER (buffer_len_ms IS NOT NULL)
        AS buffer_len_ms,
    coalesce(
        last(bitrate ORDER BY ts, bitrate)
            FILTER (bitrate IS NOT NULL AND event_type = 'level_switched'),
        1500
    ) AS current_bitrate,
    coalesce((
        SELECT arg_max(avg_kbps, position) FROM throughput_ewma AS s
        WHERE s.session_id = m.session_id AND s.ts < cutoff
    ), 0) AS avg_throughput
FROM minutes AS m JOIN events AS e ON e.session_id = m.session_id AND ts < cutoff
GROUP BY m.session_id, minute_no, cutoff
