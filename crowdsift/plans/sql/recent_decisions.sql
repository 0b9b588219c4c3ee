-- uses: report_time
SELECT
    row_number() OVER (ORDER BY ts DESC, channel_id, session_id, score, action)::INTEGER
        AS position,
    ts, channel_id, session_id, score, action
FROM decision_log, report_time
WHERE ts <= t
QUALIFY position <= 50
