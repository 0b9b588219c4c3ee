-- uses: apply_enforcement_actions
SELECT session_id, channel_id, action, reason, ts, duration_seconds, expires_at
FROM apply_enforcement_actions
WHERE is_active
