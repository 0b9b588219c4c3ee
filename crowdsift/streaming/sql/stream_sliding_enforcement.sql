-- uses: requests=accepted_requests, windowed=sliding_windows, features=strict_features
-- uses: ruled=conservative_rules, rule_verdicts
SELECT
    channel_id,
    session_id,
    window_start + INTERVAL 5 MINUTE AS ts,
    risk AS score,
    reasons,
    action,
    printf('risk_score_%.3f', risk) AS reason,
    window_start + INTERVAL 10 MINUTE AS expires_at,
    action = 'challenge' AS challenge_issued
FROM rule_verdicts
