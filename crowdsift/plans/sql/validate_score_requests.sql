-- The wording of an error is free, so it is left out.
WITH calls AS (
    SELECT call_id, try_cast(body AS JSON) AS doc, json_extract(doc, '$.features') AS given
    FROM score_requests
),
read AS (
    SELECT
        *,
        map_from_entries([
            (name, try_cast(given ->> name AS DOUBLE)) FOR name IN list_distinct(json_keys(given))
            IF regexp_full_match(given ->> name, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(given ->> name AS DOUBLE))
        ]) AS numbers
    FROM calls
),
valid_calls AS (
    SELECT
        call_id,
        doc ->> 'session_id' AS session_id,
        doc ->> 'channel_id' AS channel_id,
        numbers['reqs_per_min'] AS reqs_per_min,
        numbers['unique_segments']::BIGINT AS unique_segments,
        numbers['avg_ttfb_ms'] AS avg_ttfb_ms,
        numbers['cadence_std_ms'] AS cadence_std_ms,
        numbers['non200_rate'] AS non200_rate,
        numbers['cmcd_bl_avg'] AS cmcd_bl_avg,
        coalesce(numbers['cmcd_br_changes'], 0)::BIGINT AS cmcd_br_changes,
        coalesce(numbers['ja4_rarity_score'], 0) AS ja4_rarity_score,
        coalesce(given ->> 'asn_type', 'unknown') AS asn_type,
        coalesce(numbers['referrer_entropy'], 0) AS referrer_entropy
    FROM read
    WHERE json_type(doc, 'session_id') = 'VARCHAR' AND json_type(doc, 'channel_id') = 'VARCHAR'
        AND json_type(given, 'session_id') = 'VARCHAR'
        AND json_type(given, 'channel_id') = 'VARCHAR'
        AND coalesce(json_type(given, 'asn_type'), 'VARCHAR') = 'VARCHAR'
        AND list_has_all(
            map_keys(numbers), ['reqs_per_min', 'avg_ttfb_ms', 'cadence_std_ms', 'non200_rate']
        )
        AND numbers['unique_segments'] % 1 = 0
        AND (numbers['cmcd_br_changes'] % 1 = 0 OR NOT json_exists(given, 'cmcd_br_changes'))
        AND (numbers['ja4_rarity_score'] IS NOT NULL OR NOT json_exists(given, 'ja4_rarity_score'))
        AND (numbers['referrer_entropy'] IS NOT NULL OR NOT json_exists(given, 'referrer_entropy'))
        AND (numbers['cmcd_bl_avg'] IS NOT NULL OR (given ->> 'cmcd_bl_avg') IS NULL)
)
SELECT call_id, session_id IS NOT NULL AS valid, valid_calls.* EXCLUDE (call_id)
FROM score_requests LEFT JOIN valid_calls USING (call_id)
