SELECT
    ts,
    session_id,
    channel_id,
    CASE
        WHEN score >= 0.8e0 THEN 'block'
        WHEN score >= 0.5e0 THEN 'challenge'
        WHEN score >= 0.3e0 THEN 'suppress'
        ELSE 'count'
    END AS action,
    printf('risk_score_%.3f', score) AS reason,
    300::BIGINT AS duration_seconds,
    ts + INTERVAL 300 SECOND AS expires_at,
    score >= 0.5e0 AND score < 0.8e0 AS challenge_issued
FROM decision_log
