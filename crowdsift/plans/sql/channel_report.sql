-- uses: last_day_decisions, channel_top_asns, channel_geo_distribution
SELECT
    channel_id,
    count(DISTINCT session_id) AS raw_viewers,
    count(*) FILTER (action = 'count') AS counted,
    count(*) FILTER (action = 'suppress') AS suppressed,
    count(*) FILTER (action = 'challenge') AS challenged,
    count(*) FILTER (action = 'block') AS blocked,
    counted + floor(challenged * 0.7e0)::BIGINT AS adjusted_viewers,
    round(avg(thousandths)) / 1000 AS avg_risk_score,
    coalesce((
        SELECT list(struct_pack(asn, sessions, avg_score) ORDER BY position)
        FROM channel_top_asns WHERE channel_id = d.channel_id
    ), []) AS top_asns,
    coalesce((
        SELECT list(struct_pack(country, viewer_count) ORDER BY position)
        FROM channel_geo_distribution WHERE channel_id = d.channel_id
    ), []) AS geo_distribution
FROM last_day_decisions AS d
GROUP BY channel_id
