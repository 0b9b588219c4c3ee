-- uses: report_time, session_labels
WITH measures AS (
    SELECT
        date_trunc('minute', ts) + to_minutes(ahead) AS m,
        avg((is_bot IS FALSE)::INTEGER) FILTER (score > 0.5) AS fp_rate,
        avg((action IN ('challenge', 'block'))::INTEGER) FILTER (is_bot) AS recall
    FROM decision_log LEFT JOIN session_labels USING (session_id),
        report_time, range(61) AS r(ahead)
    WHERE ts BETWEEN m - INTERVAL 1 HOUR AND m AND m <= t
    GROUP BY m
)
SELECT 'fp_warning' AS alert, 5 AS hold, m, fp_rate AS value FROM measures WHERE fp_rate > 0.02e0
UNION ALL SELECT 'fp_critical', 5, m, fp_rate FROM measures WHERE fp_rate > 0.05e0
UNION ALL SELECT 'recall_drop', 10, m, recall FROM measures WHERE recall < 0.85e0
