-- uses: report_time, flat_decisions
SELECT
    row_number() OVER (ORDER BY count(*) DESC, coalesce(c.asn, 0))::INTEGER AS position,
    coalesce(c.asn, 0) AS asn,
    count(*) AS session_count,
    count(DISTINCT session_id) AS distinct_sessions,
    avg(thousandths) / 1000 AS avg_risk_score
FROM flat_decisions AS d JOIN cdn_log AS c USING (session_id), report_time
WHERE d.ts BETWEEN t - INTERVAL 1 MONTH AND t
GROUP BY coalesce(c.asn, 0)
HAVING count(*) > 1000 AND sum(thousandths) > 500 * count(*)
QUALIFY position <= 10
