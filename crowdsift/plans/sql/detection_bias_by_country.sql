-- uses: session_labels
WITH located AS (
    SELECT session_id, country FROM cdn_log WHERE country <> '' GROUP BY session_id, country
    QUALIFY row_number() OVER (PARTITION BY session_id ORDER BY count(*) DESC, country) = 1
),
viewers AS (
    SELECT session_id, bool_or(action IN ('challenge', 'block')) AS flagged
    FROM decision_log JOIN session_labels USING (session_id)
    WHERE NOT is_bot
    GROUP BY session_id
)
SELECT
    coalesce(country, '') AS country,
    count(*) AS legitimate_sessions,
    count(*) FILTER (flagged) AS flagged_sessions,
    flagged_sessions / legitimate_sessions AS fp_rate,
    fp_rate / (SELECT nullif(avg(flagged::INTEGER), 0) FROM viewers) AS disparity
FROM viewers LEFT JOIN located USING (session_id)
GROUP BY 1
