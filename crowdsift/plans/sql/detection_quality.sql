-- uses: session_labels
SELECT
    model_version,
    ts::DATE AS dt,
    count(*) FILTER (action IN ('challenge', 'block') AND is_bot) AS tp,
    count(*) FILTER (action IN ('challenge', 'block') AND NOT is_bot) AS fp,
    count(*) FILTER (is_bot) - tp AS fn,
    count(*) FILTER (NOT is_bot) - fp AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    fp / nullif(fp + tn, 0) AS fp_rate
FROM decision_log JOIN session_labels USING (session_id)
GROUP BY model_version, dt
