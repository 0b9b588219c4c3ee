-- uses: report_time
WITH reviews AS (
    SELECT session_id FROM manual_reviews, report_time
    WHERE review_date BETWEEN t - INTERVAL 7 DAY AND t
)
SELECT
    action,
    count(r.session_id) AS false_positives,
    count(*) AS total_actions,
    false_positives / total_actions AS fp_rate
FROM decision_log AS d LEFT JOIN reviews AS r ON r.session_id = d.session_id, report_time
WHERE ts BETWEEN t - INTERVAL 7 DAY AND t
GROUP BY action
