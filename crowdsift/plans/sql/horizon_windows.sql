-- uses: logged_requests
SELECT *, time_bucket(to_seconds(minutes * 60), ts) AS window_start
FROM logged_requests, (VALUES ('30s', 0.5), ('5m', 5), ('1h', 60)) AS horizons(variant, minutes)
