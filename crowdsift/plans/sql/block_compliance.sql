-- uses: valid_orders
WITH orders AS (
    SELECT * FROM valid_orders
    QUALIFY row_number() OVER (
        PARTITION BY session_id, ts ORDER BY (duration_seconds, action, reason, channel_id) DESC
    ) = 1
),
requests AS (
    SELECT *, coalesce(status, 200) BETWEEN 200 AND 299 AS is_served FROM cdn_log
    WHERE session_id <> ''
)
SELECT
    o.session_id,
    o.ts AS blocked_at,
    expires_at,
    count(*) AS requests,
    count(*) FILTER (is_served) AS served,
    coalesce(sum(resp_bytes) FILTER (is_served), 0)::BIGINT AS served_bytes,
    max(r.ts) FILTER (is_served) AS last_served_at
FROM requests AS r ASOF JOIN orders AS o ON r.session_id = o.session_id AND r.ts >= o.ts
WHERE action = 'block' AND r.ts < expires_at
GROUP BY 1, 2, 3
