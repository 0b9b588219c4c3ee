WITH RECURSIVE clients AS (
    SELECT DISTINCT session_id, client_ip, channel_id, asn, ja4
    FROM cdn_log
    WHERE session_id <> ''
        AND session_id IN (SELECT session_id FROM decision_log WHERE score >= 0.5)
),
links AS MATERIALIZED (
    SELECT a.session_id AS one, b.session_id AS other
    FROM clients AS a JOIN clients AS b USING (client_ip)
    WHERE client_ip <> ''
    UNION
    SELECT a.session_id, b.session_id
    FROM clients AS a JOIN clients AS b USING (channel_id, asn, ja4)
    WHERE channel_id <> '' AND ja4 <> '' AND asn <> 0
),
reached(session_id, origin) AS (
    SELECT one, one FROM links GROUP BY one HAVING one = min(other)
    UNION
    SELECT other, origin FROM reached JOIN links ON session_id = one
)
SELECT session_id, min(origin) AS farm_id, count(*) OVER (PARTITION BY min(origin)) AS farm_size
FROM reached
GROUP BY session_id
QUALIFY farm_size >= 3
