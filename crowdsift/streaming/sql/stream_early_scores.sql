-- uses: windowed=windows_by_tick, features=standard_features, ruled=detection_rules, rule_verdicts
SELECT
    channel_id, session_id, window_start,
    variant AS tick,
    round(reqs_per_min * 5)::BIGINT AS requests,
    score, reasons, action,
    variant < window_start + INTERVAL 5 MINUTE AS provisional
FROM rule_verdicts
