-- uses: stream_detect_viewers
SELECT * FROM main.decision_log
UNION ALL BY NAME
SELECT
    ts, session_id, channel_id, score, confidence, string_split(reasons, ',') AS reasons, action,
    model_version
FROM stream_detect_viewers
