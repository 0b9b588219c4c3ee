WITH lines AS (
    SELECT unnest(regexp_extract(
        line,
        '^ *\S+ - - \[([^\]]+)\] "(\S+) ([^\s?]*)\S* \S+" (\d+) \d+ "[^"]*" ".*" (\d+(?:\.\d+)?)$',
        ['stamp', 'method', 'path', 'code', 'took']
    ))
    FROM api_access_log
)
SELECT
    try_strptime(stamp, '%d/%b/%Y:%H:%M:%S %z') AS ts,
    method || ' ' || regexp_replace(path, '(/api/v1/(channels|sessions)/)[^/]+', '\1{id}', 'g')
        AS endpoint,
    try_cast(code AS DOUBLE) AS status,
    try_cast(took AS DOUBLE) AS seconds
FROM lines
WHERE ts IS NOT NULL
