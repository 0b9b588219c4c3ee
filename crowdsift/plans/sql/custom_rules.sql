-- uses: session_features
SELECT
    *,
    [
        ('steady_datacenter', 0.5e0, asn_type = 'hosting' AND cadence_std_ms < 100),
        ('sustained_lockstep', 0.375e0, cadence_std_ms < 20 AND reqs_per_min >= 2),
        ('request_flood', 0.25e0, reqs_per_min > 25),
        ('failing_client', 0.125e0, non200_rate > 0.1e0 OR ja4_rarity_score > 0.7e0)
    ]::STRUCT(reason VARCHAR, weight DOUBLE, fired BOOLEAN)[] AS rules,
    0.9e0 AS confidence,
    'custom_v1' AS model_version
FROM session_features
