-- uses: accepted_requests
SELECT
    alert,
    2 AS hold,
    date_trunc('minute', received_at) AS m,
    quantile_cont(epoch_us(received_at) - epoch_us(ts), 0.95) / 1e6 AS value
FROM accepted_requests, (VALUES (10), (15)) AS thresholds(alert)
GROUP BY alert, m
HAVING value > alert
