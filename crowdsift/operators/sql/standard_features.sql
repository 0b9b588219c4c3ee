-- Reads windowed: requests with window_start, the window's minutes and a variant to group by.
WITH read AS (
    SELECT
        *,
        (channel_id, session_id, window_start, variant) AS id,
        if(regexp_full_match(cmcd['br'], '[+-]?\d+'), try_cast(cmcd['br'] AS BIGINT), NULL) AS br,
        CASE WHEN regexp_full_match(cmcd['bl'], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            THEN try_cast(cmcd['bl'] AS DOUBLE) END AS bl
    FROM windowed
),
ordered AS (
    SELECT
        *,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER (PARTITION BY id ORDER BY ts)) / 1000 AS gap,
        br <> lag(br) OVER (PARTITION BY id, br IS NULL ORDER BY ts, request_id NULLS FIRST, br)
            AS switched,
        first(ja4) OVER (PARTITION BY id ORDER BY ts, request_id NULLS FIRST, ja4 NULLS FIRST)
            AS first_ja4,
        first(asn) OVER (PARTITION BY id ORDER BY ts, request_id NULLS FIRST, asn NULLS FIRST)
            AS first_asn,
        count(*) OVER (PARTITION BY id, referrer <> '') / count(*) OVER (PARTITION BY id, referrer)
            AS surprise
    FROM read
)
SELECT
    variant,
    channel_id,
    session_id,
    window_start,
    count(*) / any_value(minutes)::DOUBLE AS reqs_per_min,
    count(DISTINCT path) FILTER (path LIKE '%.ts' OR path LIKE '%.m4s') AS unique_segments,
    coalesce(avg(nullif(ttfb_ms, 0)), 0) AS avg_ttfb_ms,
    coalesce(stddev_samp(gap), 0) AS cadence_std_ms,
    count(*) FILTER (status <> 200) / count(*) AS non200_rate,
    coalesce(avg(bl) FILTER (isfinite(bl)), 0) AS cmcd_bl_avg,
    count(*) FILTER (switched) AS cmcd_br_changes,
    CASE
        WHEN coalesce(max(first_ja4), '') = '' THEN 0
        WHEN max(first_ja4) ILIKE '%bot%' OR length(max(first_ja4)) < 20 THEN 0.9
        WHEN starts_with(max(first_ja4), 'ja4h_') THEN 0.3
        ELSE 0.6
    END::DOUBLE AS ja4_rarity_score,
    CASE
        WHEN max(first_asn) IN (8075, 13335, 14061, 15169, 16509) THEN 'hosting'
        WHEN coalesce(max(first_asn), 0) = 0 THEN 'unknown'
        ELSE 'residential'
    END AS asn_type,
    coalesce(avg(log2(surprise)) FILTER (referrer <> ''), 0) AS referrer_entropy,
    count(*) FILTER (isfinite(bl)) AS buffers
FROM ordered
GROUP BY variant, channel_id, session_id, window_start
