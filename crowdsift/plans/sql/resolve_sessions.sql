SELECT
    CASE
        WHEN cmcd['sid'] <> '' THEN 'cmcd'
        WHEN cookie_id <> '' THEN 'cookie'
        ELSE 'fingerprint'
    END AS key_source,
    CASE key_source
        WHEN 'cmcd' THEN cmcd['sid']
        WHEN 'cookie' THEN cookie_id
        ELSE concat(sha256(concat(client_ip)), ':', sha256(concat(user_agent)), ':', ja4)
    END AS session_key,
    count(*) AS requests,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(DISTINCT nullif(session_id, '')) AS logged_sessions,
    count(*) - count(nullif(session_id, '')) AS rescued_requests
FROM cdn_log
GROUP BY ALL
