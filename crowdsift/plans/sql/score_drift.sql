-- uses: report_time, flat_decisions
WITH scores AS (
    SELECT *, ts >= t - INTERVAL 24 HOUR AS is_current, least(thousandths // 100, 9) AS own_bin
    FROM flat_decisions, report_time
    WHERE ts BETWEEN t - INTERVAL 31 DAY AND t
),
shares AS (
    SELECT
        model_version,
        count(*) FILTER (NOT is_current) AS baseline_rows,
        count(*) FILTER (is_current) AS current_rows,
        avg(thousandths) FILTER (NOT is_current) / 1000 AS baseline_mean,
        avg(thousandths) FILTER (is_current) / 1000 AS current_mean,
        (count(*) FILTER (NOT is_current AND own_bin = bin) + 1) / (baseline_rows + 10) AS earlier,
        (count(*) FILTER (is_current AND own_bin = bin) + 1) / (current_rows + 10) AS later
    FROM scores, range(10) AS bins(bin)
    GROUP BY model_version, bin
)
SELECT * EXCLUDE (earlier, later), sum((later - earlier) * ln(later / earlier)) AS psi
FROM shares
WHERE baseline_rows > 0 AND current_rows > 0
GROUP BY ALL
