SELECT
    session_id,
    row_number() OVER (PARTITION BY session_id ORDER BY ts, request_id NULLS FIRST) AS position,
    ts,
    request_id
FROM cdn_log
WHERE session_id <> ''
