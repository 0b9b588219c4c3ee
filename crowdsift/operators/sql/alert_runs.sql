-- Reads breaches: per alert, the minutes that meet its condition, with their value and its hold.
WITH numbered AS (
    SELECT *, m - to_minutes(row_number() OVER (PARTITION BY alert ORDER BY m)) AS run FROM breaches
)
SELECT
    alert,
    min(m) AS started_at,
    min(m) + to_minutes(hold) AS fired_at,
    max(m) AS ended_at,
    min(value) AS lowest,
    max(value) AS highest
FROM numbered
GROUP BY alert, hold, run
HAVING fired_at <= ended_at
