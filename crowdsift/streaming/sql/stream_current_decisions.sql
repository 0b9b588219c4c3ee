-- uses: session_details
SELECT session_id, ts, score, action, reasons, ts + INTERVAL 1 HOUR AS expires_at
FROM session_details
WHERE position = 1
