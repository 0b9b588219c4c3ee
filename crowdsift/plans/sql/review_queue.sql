-- uses: report_time
SELECT
    session_id,
    row_number() OVER (ORDER BY max(score) DESC, min(ts), session_id) AS position,
    count(*) AS open_blocks,
    count(DISTINCT channel_id) AS channels,
    max(score) AS max_score,
    min(ts) AS waiting_since
FROM decision_log AS d, report_time
WHERE action = 'block' AND session_id <> '' AND ts <= t AND NOT EXISTS (
    SELECT 1 FROM manual_reviews
    WHERE session_id = d.session_id AND manual_review_result IN ('bot', 'legitimate')
        AND review_date BETWEEN ts AND t
)
GROUP BY session_id
