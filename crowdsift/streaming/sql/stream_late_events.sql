-- uses: requests=accepted_requests, tumbling_windows
WITH judged AS (
    SELECT
        *,
        received_at > window_start + INTERVAL 330 SECOND AS is_late,
        (epoch_us(ts) - lag(epoch_us(ts)) OVER (
            PARTITION BY channel_id, session_id, window_start, is_late ORDER BY ts
        )) / 1000 AS gap
    FROM tumbling_windows
)
SELECT
    channel_id,
    session_id,
    window_start,
    count(*) FILTER (NOT is_late) AS on_time,
    count(*) FILTER (is_late) AS late,
    coalesce(stddev_samp(gap) FILTER (NOT is_late), 0) AS cadence_std_ms
FROM judged
GROUP BY ALL
