-- uses: last_day_decisions
SELECT
    d.channel_id,
    coalesce(c.country, '') AS country,
    count(*) AS viewer_count,
    count(DISTINCT session_id) AS distinct_sessions,
    row_number() OVER (
        PARTITION BY d.channel_id ORDER BY count(*) DESC, coalesce(c.country, '')
    )::INTEGER AS position
FROM last_day_decisions AS d JOIN cdn_log AS c USING (session_id)
GROUP BY d.channel_id, coalesce(c.country, '')
QUALIFY position <= 20
