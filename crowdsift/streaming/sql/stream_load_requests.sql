-- uses: accepted_requests
SELECT ts, request_id, channel_id, session_id, path
FROM accepted_requests
QUALIFY coalesce(request_id, '') = ''
    OR row_number() OVER (PARTITION BY request_id, ts ORDER BY msg_id) = 1
