-- uses: requests=accepted_requests, windowed=tumbling_windows, features=standard_features
-- uses: ruled=detection_rules, rule_verdicts
SELECT
    channel_id, session_id, window_start + INTERVAL 5 MINUTE AS ts,
    score, confidence, reasons, action, model_version,
    reqs_per_min, cadence_std_ms, non200_rate, ja4_rarity_score, asn_type, cmcd_bl_avg
FROM rule_verdicts
