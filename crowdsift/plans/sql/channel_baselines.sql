-- uses: session_features
WITH tall AS (
    UNPIVOT (SELECT * EXCLUDE (asn_type) FROM session_features)
    ON COLUMNS(* EXCLUDE (channel_id, session_id, window_start))
),
scored AS (
    SELECT
        *,
        CASE WHEN stddev_samp(value) OVER norm >= 1e-9
            THEN round((value - avg(value) OVER norm) / stddev_samp(value) OVER norm, 6) END AS z
    FROM tall
    WINDOW norm AS (PARTITION BY channel_id, name)
)
SELECT
    channel_id,
    session_id,
    window_start,
    max(z) FILTER (name = 'reqs_per_min') AS z_reqs_per_min,
    max(z) FILTER (name = 'unique_segments') AS z_unique_segments,
    max(z) FILTER (name = 'avg_ttfb_ms') AS z_avg_ttfb_ms,
    max(z) FILTER (name = 'cadence_std_ms') AS z_cadence_std_ms,
    max(z) FILTER (name = 'non200_rate') AS z_non200_rate,
    max(z) FILTER (name = 'cmcd_bl_avg') AS z_cmcd_bl_avg,
    max(z) FILTER (name = 'cmcd_br_changes') AS z_cmcd_br_changes,
    max(z) FILTER (name = 'ja4_rarity_score') AS z_ja4_rarity_score,
    max(z) FILTER (name = 'referrer_entropy') AS z_referrer_entropy
FROM scored
GROUP BY ALL
