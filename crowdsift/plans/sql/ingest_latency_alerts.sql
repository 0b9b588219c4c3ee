-- uses: breaches=latency_breaches, alert_runs
SELECT alert AS threshold_s, started_at, fired_at, ended_at, highest AS worst_p95_s FROM alert_runs
