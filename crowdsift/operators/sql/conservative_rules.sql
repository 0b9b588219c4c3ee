-- Reads features.
SELECT
    *,
    [
        ('datacenter_asn', 0.4e0, asn_type = 'hosting'),
        ('lockstep_cadence', 0.3e0, cadence_std_ms < 10),
        ('high_error_rate', 0.2e0, non200_rate > 0.1e0),
        ('cmcd_inconsistent', 0.25e0, cmcd_bl_avg > 10000 AND non200_rate > 0.05e0)
    ]::STRUCT(reason VARCHAR, weight DOUBLE, fired BOOLEAN)[] AS rules,
    0.9e0 AS confidence,
    'rules_v1.0' AS model_version
FROM features
