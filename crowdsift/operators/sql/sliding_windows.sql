-- Reads requests.
SELECT
    requests.*,
    time_bucket(INTERVAL 30 SECOND, ts) - to_seconds(30 * back) AS window_start,
    5 AS minutes,
    NULL AS variant
FROM requests, range(10) AS steps(back)
