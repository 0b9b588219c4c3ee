-- uses: parsed_requests
WITH marked AS (
    SELECT
        *,
        reject_reason IS NULL AND request_id <> '' AND row_number() OVER (
            PARTITION BY reject_reason, request_id, ts ORDER BY received_at, msg_id
        ) > 1 AS repeated
    FROM parsed_requests
)
SELECT
    time_bucket(INTERVAL 5 MINUTE, received_at) AS window_start,
    count(*) AS messages,
    count(*) FILTER (reject_reason = 'malformed') AS malformed,
    count(*) FILTER (reject_reason = 'missing_id') AS missing_id,
    count(*) FILTER (reject_reason = 'bad_ts') AS bad_ts,
    count(*) FILTER (repeated) AS duplicates,
    malformed / messages AS malformed_rate,
    (missing_id + bad_ts) / messages AS incomplete_rate,
    duplicates / messages AS duplicate_rate,
    max(ts) FILTER (reject_reason IS NULL) AS newest_ts,
    (epoch_us(window_start) + 300000000 - epoch_us(newest_ts)) / 1e6 AS age_seconds
FROM marked
GROUP BY window_start
