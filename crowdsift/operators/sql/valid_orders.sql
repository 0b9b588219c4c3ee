SELECT *, try(ts + to_microseconds(duration_seconds * 1000000)) AS expires_at
FROM enforcement_actions
WHERE COLUMNS(*) IS NOT NULL AND floor(epoch(ts)) + duration_seconds
    BETWEEN epoch(TIMESTAMP '0001-01-01') AND epoch(TIMESTAMP '9999-12-31 23:59:59')
