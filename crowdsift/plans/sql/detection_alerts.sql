-- uses: breaches=detection_breaches, alert_runs
SELECT * EXCLUDE (lowest, highest), if(alert = 'recall_drop', lowest, highest) AS worst_value
FROM alert_runs
