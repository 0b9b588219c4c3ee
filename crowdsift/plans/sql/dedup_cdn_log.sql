-- Any copy may survive. This picks the same one as the job: the least by the columns shown.
SELECT
    ts,
    request_id,
    if(request_id <> '', count(*) OVER (PARTITION BY ts, request_id), 1) AS copies,
    channel_id, session_id, host, path, status, ttfb_ms
FROM cdn_log
QUALIFY coalesce(request_id, '') = '' OR row_number() OVER (
    PARTITION BY ts, request_id
    ORDER BY channel_id NULLS FIRST, session_id NULLS FIRST, host NULLS FIRST, path NULLS FIRST,
        status NULLS FIRST, ttfb_ms NULLS FIRST
) = 1
