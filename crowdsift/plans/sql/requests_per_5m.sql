SELECT time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, count(*) AS reqs
FROM cdn_log
GROUP BY ALL
