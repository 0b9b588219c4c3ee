-- Any fingerprint may be the sample. This picks the same one as the job: the greatest.
SELECT
    coalesce(channel_id, '') AS channel_id,
    coalesce(session_id, '') AS session_id,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    count(*) AS reqs,
    avg(coalesce(ttfb_ms, 0)) AS avg_ttfb_ms,
    count(DISTINCT coalesce(referrer, '')) AS uniq_referrers,
    count(*) FILTER (status IS DISTINCT FROM 200) AS non200s,
    max(coalesce(ja4, '')) AS ja4_sample
FROM cdn_log
GROUP BY ALL
