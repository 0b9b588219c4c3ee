-- uses: last_day_decisions
SELECT
    d.channel_id,
    coalesce(c.asn, 0) AS asn,
    count(*) AS sessions,
    count(DISTINCT session_id) AS distinct_sessions,
    round(avg(thousandths)) / 1000 AS avg_score,
    row_number() OVER (
        PARTITION BY d.channel_id ORDER BY count(*) DESC, coalesce(c.asn, 0)
    )::INTEGER AS position
FROM last_day_decisions AS d JOIN cdn_log AS c USING (session_id)
GROUP BY d.channel_id, coalesce(c.asn, 0)
QUALIFY position <= 10
