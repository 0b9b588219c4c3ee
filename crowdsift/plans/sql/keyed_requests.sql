WITH keyed AS (
    SELECT
        *,
        CASE
            WHEN cmcd['sid'] <> '' THEN 'cmcd'
            WHEN cookie_id <> '' THEN 'cookie'
            ELSE 'fingerprint'
        END AS key_source,
        CASE key_source
            WHEN 'cmcd' THEN cmcd['sid']
            WHEN 'cookie' THEN cookie_id
            ELSE concat(sha256(concat(client_ip)), ':', sha256(concat(user_agent)), ':', ja4)
        END AS session_key
    FROM cdn_log
    WHERE channel_id <> '' AND ts IS NOT NULL
)
SELECT * REPLACE (key_source || ':' || session_key AS session_id) FROM keyed
