-- uses: report_time
SELECT
    coalesce(client_ip, '') AS client_ip,
    count(*) AS request_count,
    count(DISTINCT coalesce(session_id, '')) AS unique_sessions,
    request_count / unique_sessions AS requests_per_session
FROM cdn_log, report_time
WHERE ts BETWEEN t - INTERVAL 1 HOUR AND t
GROUP BY 1
HAVING requests_per_session > 100
