WITH messages AS (
    SELECT msg_id, try_cast(payload AS JSON) AS doc, doc ->> 'ts' AS stamp FROM decision_messages
),
read AS (
    SELECT
        msg_id,
        if(json_type(doc, 'ts') = 'VARCHAR', 'api', 'stream') AS feed,
        CASE
            WHEN feed = 'stream' AND regexp_full_match(stamp, '\d+(\.0+)?')
                AND try_cast(stamp AS DOUBLE) < epoch(TIMESTAMP '10000-01-01')
                THEN to_timestamp(try_cast(stamp AS DOUBLE))
            WHEN regexp_full_match(
                stamp, '\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?'
            ) THEN try_cast(stamp AS TIMESTAMPTZ)
        END AS ts,
        doc ->> 'session_id' AS session_id,
        doc ->> 'channel_id' AS channel_id,
        try_cast(json_extract(doc, '$.score')::VARCHAR AS DOUBLE) AS score,
        try_cast(json_extract(doc, '$.confidence')::VARCHAR AS DOUBLE) AS confidence,
        CASE WHEN list_distinct(json_type(doc, '$.reasons[*]')) = ['VARCHAR']
            THEN array_to_string(doc ->> '$.reasons[*]', ',') ELSE '' END AS reasons,
        doc ->> 'action' AS action,
        if(json_type(doc, 'model_version') = 'VARCHAR', doc ->> 'model_version', NULL)
            AS model_version
    FROM messages
    WHERE json_type(doc, 'session_id') = 'VARCHAR' AND json_type(doc, 'channel_id') = 'VARCHAR'
)
SELECT *
FROM read
WHERE ts IS NOT NULL AND score BETWEEN 0 AND 1
    AND action IN ('count', 'suppress', 'challenge', 'block')
