-- uses: breaches=error_breaches, alert_runs
SELECT started_at, fired_at, ended_at, highest AS worst_rate FROM alert_runs
