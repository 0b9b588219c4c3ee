WITH cells AS (
    SELECT
        'decision_log' AS table_name,
        ts,
        0 AS nulls,
        concat(session_id, channel_id, array_to_string(reasons, ''), action, model_version) AS text
    FROM decision_log
    UNION ALL
    SELECT
        'enforcement_actions',
        ts,
        6 - list_count([session_id, channel_id, action, duration_seconds::TEXT, reason, ts::TEXT]),
        concat(session_id, channel_id, action, reason)
    FROM enforcement_actions
)
SELECT
    table_name,
    file_format,
    count(text) AS row_count,
    coalesce(sum(nulls), 0)::BIGINT AS null_cells,
    coalesce(sum(length(text)), 0)::BIGINT AS text_chars,
    min(ts) AS first_ts,
    max(ts) AS last_ts
FROM (VALUES ('decision_log'), ('enforcement_actions')) AS names(table_name)
LEFT JOIN cells USING (table_name), (VALUES ('json'), ('csv'), ('parquet')) AS formats(file_format)
GROUP BY ALL
