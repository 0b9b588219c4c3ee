-- uses: features=session_features, detection_rules, channel_baselines
SELECT
    channel_id, session_id, window_start, confidence,
    'channel_adaptive_v1' AS model_version,
    [
        r FOR r IN rules IF coalesce(abs(CASE r.reason
            WHEN 'high_error_rate' THEN z_non200_rate
            WHEN 'unusual_request_rate' THEN z_reqs_per_min
            WHEN 'impossible_segment_ratio' THEN z_unique_segments
        END) >= 1.5, true)
    ] AS rules
FROM detection_rules JOIN channel_baselines USING (channel_id, session_id, window_start)
