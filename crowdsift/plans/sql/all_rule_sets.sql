-- uses: features=session_features, detection_rules, request_rules, conservative_rules
SELECT *, 5 AS weight FROM detection_rules
UNION ALL SELECT *, 3 FROM request_rules
UNION ALL SELECT *, 2 FROM conservative_rules
