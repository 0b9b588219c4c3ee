-- uses: report_time, flat_decisions
SELECT
    row_number() OVER (ORDER BY count(*) DESC, reasons)::INTEGER AS position,
    reasons,
    count(*) AS occurrence_count,
    count(DISTINCT session_id) AS unique_sessions
FROM flat_decisions, report_time
WHERE thousandths > 700 AND ts BETWEEN t - INTERVAL 1 MONTH AND t
GROUP BY reasons
QUALIFY position <= 10
