-- uses: logged_requests
WITH firsts AS (
    SELECT channel_id, session_id, date_trunc('minute', min(ts)) AS minute_start
    FROM logged_requests
    GROUP BY ALL
),
minutes AS (
    SELECT
        channel_id,
        minute_start,
        count(*) AS arrivals,
        (
            SELECT count(*) FROM firsts
            WHERE channel_id = f.channel_id AND minute_start < f.minute_start
                AND minute_start >= f.minute_start - INTERVAL 30 MINUTE
        ) AS prior_arrivals,
        count(*) FILTER (session_id IN (SELECT session_id FROM decision_log WHERE score >= 0.5))
            AS risky_arrivals
    FROM firsts AS f
    GROUP BY channel_id, minute_start
)
SELECT * FROM minutes WHERE arrivals >= 3 AND 6 * arrivals > prior_arrivals
