-- uses: report_time, valid_orders
WITH given AS (SELECT valid_orders.* FROM valid_orders, report_time WHERE ts <= t),
restrictions AS (
    SELECT *, EXISTS (
        SELECT 1 FROM given
        WHERE action = 'count' AND session_id = o.session_id AND ts >= o.ts AND ts < o.expires_at
    ) AS was_lifted
    FROM given AS o
    WHERE action IN ('suppress', 'challenge', 'block')
)
SELECT
    date_trunc('month', ts)::DATE AS month,
    action,
    count(*) AS orders,
    count(DISTINCT session_id) AS sessions,
    count(*) FILTER (was_lifted) AS lifted,
    lifted / orders AS lift_rate
FROM restrictions
GROUP BY 1, 2
