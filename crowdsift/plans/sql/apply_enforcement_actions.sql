-- uses: report_time, valid_orders
SELECT
    session_id || '_' || (epoch_us(ts) / 1e6)::VARCHAR AS action_id,
    valid_orders.*,
    ts <= t AND row_number() OVER (
        PARTITION BY session_id, ts <= t
        ORDER BY (ts, duration_seconds, action, reason, channel_id) DESC
    ) = 1 AS is_current,
    is_current AND expires_at > t AS is_active
FROM valid_orders, report_time
