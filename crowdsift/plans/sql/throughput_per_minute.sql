-- uses: report_time
SELECT
    date_trunc('minute', ts) AS minute_start,
    count(*) / 60 AS events_per_second,
    quantile_cont(score, 0.95) AS p95_risk_score
FROM decision_log, report_time
WHERE ts BETWEEN t - INTERVAL 1 HOUR AND t
GROUP BY ALL
