-- uses: valid_orders
SELECT
    o.session_id,
    o.ts AS issued_at,
    expires_at,
    coalesce(outcome, 'no_answer') AS outcome,
    c.ts AS answered_at
FROM valid_orders AS o
LEFT JOIN edge_challenges AS c ON c.session_id = o.session_id AND c.ts >= o.ts AND c.ts < expires_at
WHERE action = 'challenge' AND o.session_id <> ''
QUALIFY row_number() OVER (
    PARTITION BY o.session_id, o.ts, expires_at
    ORDER BY c.ts, list_position(['fail', 'unsolved', 'pass'], c.outcome)
) = 1
