-- uses: requests=logged_requests, tumbling_windows
WITH read AS (
    SELECT
        *,
        count(nullif(country, '')) OVER (PARTITION BY channel_id, session_id, window_start, country)
            AS compatriots,
        CASE WHEN regexp_full_match(cmcd['mtp'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(cmcd['mtp'] AS DOUBLE))
            THEN try_cast(cmcd['mtp'] AS DOUBLE) END AS mtp
    FROM tumbling_windows
)
SELECT
    channel_id,
    session_id,
    window_start,
    coalesce(max(compatriots) / nullif(count(nullif(country, '')), 0), 1) AS geo_consistency,
    count(mtp) AS mtp_samples,
    if(avg(mtp) > 0, greatest(0, 1 - stddev_pop(mtp) / avg(mtp)), 0) AS cmcd_mtp_consistency
FROM read
GROUP BY ALL
