-- uses: requests=keyed_requests, windowed=tumbling_windows, standard_features, enrich_ip
WITH openings AS (
    SELECT
        channel_id, session_id, key_source, session_key, window_start,
        count(*) AS requests,
        first(client_ip ORDER BY ts, request_id NULLS FIRST, client_ip NULLS FIRST) AS client_ip,
        first(ja4 ORDER BY ts, request_id NULLS FIRST, ja4 NULLS FIRST) AS ja4
    FROM windowed
    GROUP BY 1, 2, 3, 4, 5
),
last_day AS (
    SELECT
        window_start, ja4, 1 - count(*) / max(count(*)) OVER (PARTITION BY window_start) AS rarity
    FROM (SELECT DISTINCT window_start, window_start + INTERVAL 5 MINUTE AS ends FROM openings)
    JOIN cdn_log ON ts >= ends - INTERVAL 24 HOUR AND ts < ends
    WHERE ja4 <> ''
    GROUP BY 1, 2
)
SELECT
    standard_features.* REPLACE (
        coalesce(rarity, 0) AS ja4_rarity_score,
        CASE is_hosting_provider WHEN true THEN 'hosting' WHEN false THEN 'residential'
            ELSE 'unknown' END AS asn_type
    ),
    key_source, session_key, openings.requests
FROM standard_features
JOIN openings USING (channel_id, session_id, window_start)
LEFT JOIN last_day USING (window_start, ja4)
LEFT JOIN (SELECT DISTINCT client_ip, is_hosting_provider FROM enrich_ip) USING (client_ip)
