SELECT
    regexp_extract(line, '[^ \t]+') AS caller,
    row_number() OVER (ORDER BY count(*) DESC, caller) AS position,
    count(*) AS calls,
    calls > 1000 AS over_limit
FROM api_access_log
WHERE contains(line, 'POST /api/v1/score')
GROUP BY caller
QUALIFY position <= 10 OR over_limit
