-- The two blocks are the example secret, padded and combined with 0x36 and 0x5C as HMAC defines.
WITH blocks AS (
    SELECT [
        unhex(array_to_string([
            printf('%02x', xor(ascii('example-secret'[i]), pad)) FOR i IN range(1, 65)
        ], ''))
        FOR pad IN [54, 92]
    ] AS block
),
personal(table_name, column_name, value, ts) AS (
    SELECT 'cdn_log', 'client_ip', client_ip, ts FROM cdn_log
    UNION ALL SELECT 'cdn_log', 'user_agent', user_agent, ts FROM cdn_log
    UNION ALL SELECT 'cdn_log', 'cookie_id', cookie_id, ts FROM cdn_log
    UNION ALL SELECT 'player_beacons', 'viewer_id', viewer_id, ts FROM player_beacons
    UNION ALL SELECT 'chat_events', 'user_id', user_id, ts FROM chat_events
)
SELECT
    table_name,
    column_name,
    sha256(block[2] || unhex(sha256(block[1] || encode(value)))) AS token,
    count(*) AS row_count,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM personal, blocks
WHERE value <> ''
GROUP BY 1, 2, 3
