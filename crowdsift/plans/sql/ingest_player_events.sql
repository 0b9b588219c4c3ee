WITH complete AS (
    SELECT
        *,
        map_from_entries([
            (e.key, try_cast(e.value AS BIGINT)) FOR e IN map_entries(data)
            IF regexp_full_match(e.value, '[0-9]+')
        ]) AS wholes,
        map_from_entries([
            (e.key, try_cast(e.value AS DOUBLE)) FOR e IN map_entries(data)
            IF regexp_full_match(e.value, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(e.value AS DOUBLE))
        ]) AS decimals
    FROM player_beacons
    WHERE COLUMNS(* EXCLUDE (data)) IS NOT NULL
)
SELECT
    b.session_id || '_' || (epoch_us(b.ts) / 1e6)::VARCHAR AS event_id,
    coalesce(CASE WHEN regexp_full_match(
        data['ts'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN try_cast(data['ts'] AS TIMESTAMPTZ) END, b.ts) AS ts,
    coalesce(data['session_id'], b.session_id) AS session_id,
    coalesce(data['viewer_id'], b.viewer_id) AS viewer_id,
    coalesce(data['channel_id'], b.channel_id) AS channel_id,
    coalesce(data['event_type'], b.event_type) AS event_type,
    wholes['bitrate'] AS bitrate,
    wholes['stall_ms'] AS stall_ms,
    coalesce(wholes['buffer_len_ms'], wholes['buffer_length']) AS buffer_len_ms,
    data['error_code'] AS error_code,
    wholes['segment_sn'] AS segment_sn,
    wholes['bytes'] AS bytes,
    decimals['load_time_ms'] AS load_time_ms,
    decimals['ttfb_ms'] AS ttfb_ms,
    decimals['current_time'] AS playhead_s
FROM complete AS b
