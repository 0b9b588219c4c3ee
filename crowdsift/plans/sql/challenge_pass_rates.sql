-- uses: flat_decisions
WITH matched AS (
    SELECT
        coalesce(provider, '') AS provider,
        outcome,
        coalesce((
            SELECT first(action ORDER BY d.ts DESC, mildness)
            FROM flat_decisions AS d
            WHERE d.session_id = c.session_id AND d.session_id <> ''
                AND d.ts <= c.ts AND d.ts > c.ts - INTERVAL 1 HOUR
        ), 'none') AS prior_action
    FROM edge_challenges AS c
)
SELECT
    provider,
    prior_action,
    count(*) AS challenges,
    count(*) FILTER (outcome = 'pass') AS passed,
    count(*) FILTER (outcome = 'fail') AS failed,
    count(*) FILTER (outcome = 'unsolved') AS unsolved,
    passed / challenges AS pass_rate
FROM matched
GROUP BY provider, prior_action
