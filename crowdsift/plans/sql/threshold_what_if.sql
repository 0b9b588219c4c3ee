SELECT
    channel_id,
    action AS stored_action,
    CASE
        WHEN score >= 0.9e0 THEN 'block'
        WHEN score >= 0.7e0 THEN 'challenge'
        WHEN score >= 0.3e0 THEN 'suppress'
        ELSE 'count'
    END AS new_action,
    count(*) AS decisions,
    count(DISTINCT session_id) AS sessions
FROM decision_log
GROUP BY ALL
