-- uses: report_time
SELECT
    count(*) AS total_decisions,
    avg(score) AS avg_risk_score,
    avg((action = 'block')::INTEGER) AS block_rate,
    avg((action = 'challenge')::INTEGER) AS challenge_rate,
    count(*) / 604800 AS avg_events_per_second,
    quantile_cont(score, 0.95) AS p95_risk_score
FROM decision_log, report_time
WHERE ts BETWEEN t - INTERVAL 7 DAY AND t
