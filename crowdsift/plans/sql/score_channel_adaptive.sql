-- uses: ruled=channel_adaptive_rules, rule_verdicts
SELECT channel_id, session_id, window_start, score, confidence, reasons, action, model_version
FROM rule_verdicts
