-- uses: valid_orders
WITH filed AS (
    SELECT DISTINCT session_id, filed_at, lower(trim(outcome, ' ')) AS outcome FROM appeals
    WHERE session_id <> '' AND filed_at IS NOT NULL
),
restrictions AS (
    SELECT *, EXISTS (
        SELECT 1 FROM valid_orders
        WHERE action = 'count' AND session_id = o.session_id AND ts >= o.ts AND ts < o.expires_at
    ) AS lifted
    FROM valid_orders AS o
    WHERE action IN ('suppress', 'challenge', 'block')
),
matched AS (
    SELECT filed.*, action, expires_at, lifted
    FROM filed LEFT JOIN restrictions AS r ON r.session_id = filed.session_id AND ts <= filed_at
    QUALIFY row_number() OVER (
        PARTITION BY filed.session_id, filed_at, outcome ORDER BY (ts, expires_at, action) DESC
    ) = 1
)
SELECT
    date_trunc('month', filed_at)::DATE AS month,
    coalesce(action, 'none') AS action,
    count(*) AS appeals,
    count(*) FILTER (outcome = 'granted') AS granted,
    count(*) FILTER (outcome = 'denied') AS denied,
    count(*) FILTER (outcome = 'granted' AND filed_at < expires_at AND NOT lifted)
        AS still_enforced,
    granted / nullif(granted + denied, 0) AS grant_rate
FROM matched
GROUP BY 1, 2
