WITH requests AS (SELECT * FROM cdn_log WHERE session_id <> ''),
starts AS (
    SELECT session_id, ts AS first_seen
    FROM requests
    QUALIFY (ts < lag(ts) OVER (PARTITION BY session_id ORDER BY ts) + INTERVAL 1 HOUR) IS NOT TRUE
),
visits AS (
    SELECT
        r.session_id,
        first_seen,
        max(ts) AS last_activity,
        count(*) AS request_count,
        last(channel_id ORDER BY ts, channel_id) FILTER (channel_id <> '') AS channel_id,
        last(ja4 ORDER BY ts, ja4) FILTER (ja4 <> '') AS ja4
    FROM requests AS r ASOF JOIN starts AS s ON r.session_id = s.session_id AND ts >= first_seen
    GROUP BY ALL
)
SELECT v.*, action AS current_action, score AS risk_score
FROM visits AS v
LEFT JOIN decision_log AS d
    ON d.session_id = v.session_id AND ts >= first_seen AND ts < last_activity + INTERVAL 1 HOUR
QUALIFY row_number() OVER (
    PARTITION BY v.session_id, first_seen ORDER BY ts DESC, score DESC, action DESC
) = 1
