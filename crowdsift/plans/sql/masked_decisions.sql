-- uses: flat_decisions
SELECT ts, session_id[:8] || '***' AS session_id, channel_id, score, reasons, action
FROM flat_decisions
