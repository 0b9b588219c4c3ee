-- uses: features=enriched_features, ruled=detection_rules, rule_verdicts
SELECT
    channel_id, key_source, session_key, window_start, requests, asn_type, ja4_rarity_score,
    score, reasons, action
FROM rule_verdicts
