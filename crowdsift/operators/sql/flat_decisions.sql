SELECT
    * REPLACE (coalesce(array_to_string(reasons, ','), '') AS reasons),
    round(score * 1000)::BIGINT AS thousandths,
    list_position(['block', 'challenge', 'suppress', 'count'], action) AS mildness
FROM decision_log
