SELECT session_id, manual_review_result = 'bot' AS is_bot
FROM manual_reviews
WHERE session_id <> '' AND manual_review_result IN ('bot', 'legitimate')
QUALIFY row_number() OVER (
    PARTITION BY session_id ORDER BY review_date DESC NULLS LAST, manual_review_result
) = 1
