WITH objects AS (
    SELECT
        msg_id,
        received_at,
        if(json_type(try_cast(payload AS JSON)) = 'OBJECT', try_cast(payload AS JSON), NULL) AS doc
    FROM cdn_messages
),
fields AS (
    SELECT
        *,
        map_from_entries([
            (name, doc ->> name) FOR name IN list_distinct(json_keys(doc))
            IF json_type(doc, name) = 'VARCHAR'
        ]) AS texts,
        map_from_entries([
            (name, doc ->> name) FOR name IN ['status', 'ttfb_ms', 'resp_bytes', 'asn']
            IF regexp_full_match(doc ->> name, '[0-9]+')
        ]) AS numbers
    FROM objects
)
SELECT
    msg_id,
    received_at,
    CASE WHEN regexp_full_match(
        texts['ts'], '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
    ) THEN try_cast(texts['ts'] AS TIMESTAMPTZ) END AS ts,
    CASE
        WHEN doc IS NULL THEN 'malformed'
        WHEN (texts['session_id'] <> '' AND texts['channel_id'] <> '') IS NOT TRUE THEN 'missing_id'
        WHEN ts IS NULL THEN 'bad_ts'
    END AS reject_reason,
    texts['request_id'] AS request_id,
    texts['channel_id'] AS channel_id,
    texts['session_id'] AS session_id,
    texts['client_ip'] AS client_ip,
    texts['user_agent'] AS user_agent,
    texts['referrer'] AS referrer,
    texts['host'] AS host,
    texts['path'] AS path,
    texts['query'] AS query,
    try_cast(numbers['status'] AS INTEGER) AS status,
    try_cast(numbers['ttfb_ms'] AS BIGINT) AS ttfb_ms,
    try_cast(numbers['resp_bytes'] AS BIGINT) AS resp_bytes,
    texts['country'] AS country,
    try_cast(numbers['asn'] AS BIGINT) AS asn,
    texts['ja3'] AS ja3,
    texts['ja4'] AS ja4,
    texts['event_type'] AS event_type,
    texts['cookie_id'] AS cookie_id,
    MAP {'sid': doc ->> '$.cmcd.sid', 'br': doc ->> '$.cmcd.br', 'bl': doc ->> '$.cmcd.bl'} AS cmcd
FROM fields
