-- uses: breaches=feed_breaches, alert_runs
SELECT * EXCLUDE (lowest, highest), highest AS worst_value FROM alert_runs
