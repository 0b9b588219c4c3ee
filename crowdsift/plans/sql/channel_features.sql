-- uses: requests=logged_requests, tumbling_windows, flat_decisions
WITH present AS (
    SELECT
        *,
        coalesce((
            SELECT first(action ORDER BY ts DESC, mildness)
            FROM flat_decisions AS d
            WHERE d.channel_id = p.channel_id AND d.session_id = p.session_id
                AND ts > window_start - INTERVAL 55 MINUTE
                AND ts <= window_start + INTERVAL 5 MINUTE
        ), 'count') AS action
    FROM (SELECT DISTINCT channel_id, session_id, window_start FROM tumbling_windows) AS p
),
countries AS (
    SELECT
        channel_id,
        window_start,
        count(DISTINCT session_id)
            / sum(count(DISTINCT session_id)) OVER (PARTITION BY channel_id, window_start) AS share
    FROM tumbling_windows
    WHERE country <> ''
    GROUP BY channel_id, window_start, country
),
networks AS (
    SELECT channel_id, window_start, asn, count(DISTINCT session_id) AS sessions
    FROM tumbling_windows
    WHERE asn <> 0
    GROUP BY ALL
)
SELECT
    channel_id,
    window_start,
    count(*) AS ccv_raw,
    count(*) FILTER (action = 'count')
        + floor(count(*) FILTER (action = 'challenge') * 0.7e0)::BIGINT AS ccv_adjusted,
    coalesce((
        SELECT sum(share * log2(1 / share)) FROM countries
        WHERE channel_id = p.channel_id AND window_start = p.window_start
    ), 0) AS geo_entropy,
    coalesce((
        SELECT max(sessions) FROM networks
        WHERE channel_id = p.channel_id AND window_start = p.window_start
    ), 0) / count(*) AS asn_concentration
FROM present AS p
GROUP BY channel_id, window_start
