-- uses: standard_features
-- Reads windowed.
WITH gaps AS (
    SELECT
        *,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER (
            PARTITION BY channel_id, session_id, window_start, event_type ORDER BY ts
        )) / 1000 AS gap
    FROM windowed
),
strict AS (
    SELECT
        channel_id,
        session_id,
        window_start,
        count(*) / 5 AS reqs_per_min,
        count(DISTINCT coalesce(path, '')) AS unique_segments,
        avg(coalesce(ttfb_ms, 0)) AS avg_ttfb_ms,
        coalesce(stddev_pop(gap) FILTER (event_type = 'segment_request'), 0) AS cadence_std_ms,
        count(*) FILTER (status IS DISTINCT FROM 200) / count(*) AS non200_rate
    FROM gaps
    GROUP BY ALL
)
SELECT
    strict.*,
    if(buffers > 0, cmcd_bl_avg, NULL) AS cmcd_bl_avg,
    cmcd_br_changes,
    ja4_rarity_score,
    asn_type,
    referrer_entropy
FROM strict JOIN standard_features USING (channel_id, session_id, window_start)
