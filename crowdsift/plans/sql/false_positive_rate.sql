-- uses: report_time
SELECT
    count(*) FILTER (manual_review_result = 'legitimate') AS false_positives,
    count(*) AS total,
    false_positives / nullif(total, 0) AS fp_rate
FROM decision_log LEFT JOIN manual_reviews USING (session_id), report_time
WHERE score > 0.5 AND ts BETWEEN t - INTERVAL 1 HOUR AND t
