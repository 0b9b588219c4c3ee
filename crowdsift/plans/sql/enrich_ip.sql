WITH addresses AS (
    SELECT text, [try_cast(o AS BIGINT) FOR o IN string_split(text, '.')] AS o
    FROM (
        SELECT client_ip AS text FROM cdn_log
        UNION SELECT ip_start FROM ip_asn
        UNION SELECT ip_end FROM ip_asn
    )
    WHERE regexp_full_match(text, '([0-9]{1,3}\.){3}[0-9]{1,3}')
),
numbers AS (
    SELECT text, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS n
    FROM addresses
    WHERE list_max(o) <= 255
),
ranges AS MATERIALIZED (
    SELECT ip_asn.*, s.n AS low, e.n AS high
    FROM ip_asn JOIN numbers AS s ON s.text = ip_start JOIN numbers AS e ON e.text = ip_end
),
winners AS (
    SELECT *
    FROM numbers JOIN ranges ON n BETWEEN low AND high
    QUALIFY row_number() OVER (
        PARTITION BY text ORDER BY high - low, low, asn, as_org, country, is_hosting_provider
    ) = 1
)
SELECT
    ts, request_id, client_ip,
    w.asn AS range_asn, as_org, w.country AS range_country, is_hosting_provider
FROM cdn_log LEFT JOIN winners AS w ON client_ip = text
