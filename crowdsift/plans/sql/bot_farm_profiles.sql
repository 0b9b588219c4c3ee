-- uses: bot_farms
WITH traffic AS (SELECT * FROM cdn_log JOIN bot_farms USING (session_id)),
channel_rows AS (
    SELECT farm_id, channel_id, count(*) AS n FROM traffic WHERE channel_id <> '' GROUP BY ALL
),
scores AS (SELECT * FROM decision_log JOIN bot_farms USING (session_id)),
tests AS (SELECT * FROM edge_challenges JOIN bot_farms USING (session_id))
SELECT
    farm_id,
    farm_size,
    count(*) AS requests,
    coalesce(sum(resp_bytes), 0)::BIGINT AS resp_bytes,
    min(ts) AS first_seen,
    max(ts) AS last_seen,
    count(DISTINCT nullif(client_ip, '')) AS addresses,
    count(DISTINCT nullif(ja4, '')) AS fingerprints,
    count(DISTINCT nullif(channel_id, '')) AS channels,
    (
        SELECT first(channel_id ORDER BY n DESC, channel_id)
        FROM channel_rows WHERE farm_id = f.farm_id
    ) AS top_channel,
    (SELECT avg(score) FROM scores WHERE farm_id = f.farm_id) AS avg_score,
    (SELECT count(*) FROM tests WHERE farm_id = f.farm_id) AS challenges,
    (SELECT count(*) FROM tests WHERE farm_id = f.farm_id AND outcome = 'pass') AS challenges_passed
FROM traffic AS f
GROUP BY farm_id, farm_size
