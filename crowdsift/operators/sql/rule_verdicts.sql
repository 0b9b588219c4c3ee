-- Reads ruled: features with a list of rules.
SELECT
    * EXCLUDE (rules),
    least(1, list_reduce([if(r.fired, r.weight, 0) FOR r IN rules], lambda a, b: a + b)) AS risk,
    round(risk, 3) AS score,
    [r.reason FOR r IN rules IF r.fired] AS fired,
    coalesce(array_to_string(fired, ','), '') AS reasons,
    CASE
        WHEN risk >= 0.8e0 THEN 'block'
        WHEN risk >= 0.5e0 THEN 'challenge'
        WHEN risk >= 0.3e0 THEN 'suppress'
        ELSE 'count'
    END AS action
FROM ruled
