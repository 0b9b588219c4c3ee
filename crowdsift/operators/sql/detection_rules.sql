-- Reads features.
SELECT
    *,
    [
        ('datacenter_asn', 0.4e0, asn_type = 'hosting'),
        ('lockstep_cadence', 0.3e0, cadence_std_ms < 20),
        ('high_error_rate', 0.2e0, non200_rate > 0.1e0),
        ('unusual_request_rate', 0.15e0, reqs_per_min > 20 OR reqs_per_min < 5),
        ('uncommon_ja4', 0.25e0, ja4_rarity_score > 0.7e0),
        ('cmcd_inconsistent', 0.2e0, cmcd_bl_avg > 10000 AND cmcd_br_changes > 10),
        ('low_referrer_entropy', 0.1e0, referrer_entropy < 0.5e0),
        ('impossible_segment_ratio', 0.3e0, unique_segments > 2 * reqs_per_min)
    ]::STRUCT(reason VARCHAR, weight DOUBLE, fired BOOLEAN)[] AS rules,
    0.8e0 AS confidence,
    'v2.0_advanced' AS model_version
FROM features
