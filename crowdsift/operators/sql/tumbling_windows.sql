-- Reads requests.
SELECT *, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, 5 AS minutes, NULL AS variant
FROM requests
