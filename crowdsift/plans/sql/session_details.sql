-- uses: report_time, flat_decisions
SELECT
    session_id,
    row_number() OVER newest::INTEGER AS position,
    ts, score, reasons, action, model_version,
    first(score) OVER newest AS current_score,
    first(action) OVER newest AS current_action
FROM flat_decisions, report_time
WHERE ts <= t
WINDOW newest AS (PARTITION BY session_id ORDER BY (ts, score, action, model_version, reasons) DESC)
QUALIFY position <= 50 AND first(ts) OVER newest > t - INTERVAL 1 HOUR
