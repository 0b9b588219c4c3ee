-- uses: last_day_decisions
SELECT
    channel_id,
    count(DISTINCT session_id) AS unique_viewers,
    count(*) FILTER (thousandths < 300) AS counted,
    count(*) FILTER (thousandths BETWEEN 300 AND 499) AS suppressed,
    count(*) FILTER (thousandths BETWEEN 500 AND 799) AS challenged,
    count(*) FILTER (thousandths >= 800) AS blocked,
    floor(counted + challenged * 0.7e0)::BIGINT AS adjusted_viewers,
    avg(score) AS avg_risk_score
FROM last_day_decisions
GROUP BY channel_id
