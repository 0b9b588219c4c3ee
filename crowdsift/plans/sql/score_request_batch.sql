-- uses: features=validate_score_requests, ruled=request_rules, rule_verdicts
SELECT
    call_id, received_at AS ts, session_id, channel_id,
    score, confidence, reasons, action, model_version
FROM rule_verdicts JOIN score_requests USING (call_id)
WHERE valid
