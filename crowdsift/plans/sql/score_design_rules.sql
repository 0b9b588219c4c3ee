-- uses: features=session_features_design, ruled=conservative_rules, rule_verdicts
SELECT
    channel_id, session_id, window_start, risk AS score, confidence, reasons, action, model_version
FROM rule_verdicts
