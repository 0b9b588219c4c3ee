-- uses: accepted_requests
WITH added AS (
    SELECT ts, channel_id, resp_bytes, true AS is_new
    FROM accepted_requests AS m
    WHERE coalesce(request_id, '') = ''
        OR NOT EXISTS (SELECT 1 FROM cdn_log WHERE request_id = m.request_id AND ts = m.ts)
    QUALIFY coalesce(request_id, '') = ''
        OR row_number() OVER (PARTITION BY request_id, ts ORDER BY msg_id) = 1
)
SELECT
    ts::DATE AS dt,
    coalesce(channel_id, '') AS channel_id,
    count(*) FILTER (NOT is_new) AS rows_before,
    count(*) FILTER (is_new) AS rows_added,
    count(*) AS rows_after,
    coalesce(sum(resp_bytes), 0)::BIGINT AS resp_bytes
FROM (SELECT * FROM added UNION ALL SELECT ts, channel_id, resp_bytes, false FROM cdn_log)
GROUP BY ALL
