-- uses: requests=accepted_requests, tumbling_windows
WITH ticked AS (
    SELECT
        * EXCLUDE (variant),
        time_bucket(INTERVAL 10 SECOND, received_at) + INTERVAL 10 SECOND AS tick
    FROM tumbling_windows
),
ticks AS (SELECT DISTINCT channel_id, session_id, window_start, tick AS variant FROM ticked)
SELECT * FROM ticked JOIN ticks USING (channel_id, session_id, window_start) WHERE tick <= variant
