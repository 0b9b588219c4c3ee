-- uses: ruled=all_rule_sets, rule_verdicts
SELECT
    channel_id,
    session_id,
    window_start,
    sum(score * weight) / sum(weight) AS score,
    min(confidence) AS confidence,
    coalesce(array_to_string(list_sort(list_distinct(flatten(list(fired)))), ','), '') AS reasons,
    'ensemble_3' AS model_version
FROM rule_verdicts
GROUP BY channel_id, session_id, window_start
