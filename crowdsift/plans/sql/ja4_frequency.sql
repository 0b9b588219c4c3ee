-- uses: report_time
SELECT
    ja4,
    count(*) AS requests,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    1 - count(*) / max(count(*)) OVER () AS rarity
FROM cdn_log, report_time
WHERE ja4 <> '' AND ts BETWEEN t - INTERVAL 24 HOUR AND t
GROUP BY ja4
