-- uses: session_labels
WITH listed AS (
    SELECT *, unnest(list_distinct(reasons)) AS reason
    FROM decision_log LEFT JOIN session_labels USING (session_id)
)
SELECT
    reason,
    count(*) AS decisions,
    count(*) FILTER (list_unique(reasons) = 1) AS sole_decisions,
    count(*) FILTER (is_bot) AS bot_decisions,
    count(*) FILTER (NOT is_bot) AS legitimate_decisions,
    count(*) FILTER (NOT is_bot AND action IN ('challenge', 'block')) AS wrongly_enforced,
    bot_decisions / nullif(bot_decisions + legitimate_decisions, 0) AS precision
FROM listed
GROUP BY reason
