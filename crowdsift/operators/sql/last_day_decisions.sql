-- uses: report_time, flat_decisions
SELECT flat_decisions.* FROM flat_decisions, report_time WHERE ts BETWEEN t - INTERVAL 24 HOUR AND t
