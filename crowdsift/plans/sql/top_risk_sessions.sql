-- uses: report_time, flat_decisions
SELECT
    row_number() OVER (
        ORDER BY score DESC, ts DESC, session_id, channel_id, action, reasons
    )::INTEGER AS position,
    session_id, channel_id, score, reasons, action, ts
FROM flat_decisions, report_time
WHERE ts BETWEEN t - INTERVAL 1 HOUR AND t
QUALIFY position <= 100
