-- uses: ruled=all_rule_sets, rule_verdicts
WITH actions AS (
    SELECT
        session_id,
        max(action) FILTER (model_version = 'v2.0_advanced') AS stream_action,
        max(action) FILTER (model_version = 'v2.0_api') AS request_action,
        max(action) FILTER (model_version = 'rules_v1.0') AS design_action
    FROM rule_verdicts
    GROUP BY channel_id, session_id, window_start
)
SELECT
    stream_action,
    request_action,
    design_action,
    count(*) AS windows,
    count(DISTINCT session_id) AS sessions,
    count(*) / sum(count(*)) OVER () AS share
FROM actions
GROUP BY stream_action, request_action, design_action
