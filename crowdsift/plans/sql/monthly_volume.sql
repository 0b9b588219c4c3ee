-- uses: report_time
SELECT
    strftime(ts, '%Y%m')::INTEGER AS year_month,
    count(*) AS total_decisions,
    count(DISTINCT session_id) AS unique_sessions,
    count(DISTINCT channel_id) AS active_channels
FROM decision_log, report_time
WHERE ts BETWEEN t - INTERVAL 3 MONTH AND t
GROUP BY ALL
