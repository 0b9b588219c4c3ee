SELECT
    coalesce(channel_id, '') AS channel_id,
    coalesce(session_id, '') AS session_id,
    time_bucket(INTERVAL 5 MINUTE, ts) AS window_start,
    count(*) AS reqs,
    count(DISTINCT coalesce(path, '')) AS unique_segments,
    count(DISTINCT coalesce(referrer, '')) AS uniq_referrers,
    avg(coalesce(ttfb_ms, 0)) AS avg_ttfb_ms,
    stddev_samp(coalesce(ttfb_ms, 0)) AS ttfb_std_ms,
    count(*) FILTER (status IS DISTINCT FROM 200) AS non200s,
    avg(coalesce(try_cast(regexp_extract(cmcd['bl'], '^[0-9]+$') AS UINTEGER), 0))
        AS avg_buffer_len,
    last(coalesce(ja4, '') ORDER BY ts, coalesce(request_id, ''), coalesce(ja4, '')) AS ja4_sample
FROM cdn_log
GROUP BY ALL
