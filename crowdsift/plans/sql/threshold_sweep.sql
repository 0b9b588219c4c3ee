-- uses: session_labels, flat_decisions
WITH peaks AS (
    SELECT model_version, session_id, is_bot, max(thousandths) AS peak
    FROM flat_decisions JOIN session_labels USING (session_id)
    GROUP BY ALL
)
SELECT
    model_version,
    cut::INTEGER AS cut_pct,
    count(*) FILTER (peak >= cut * 10 AND is_bot) AS tp,
    count(*) FILTER (peak >= cut * 10 AND NOT is_bot) AS fp,
    count(*) FILTER (is_bot) - tp AS fn,
    count(*) FILTER (NOT is_bot) - fp AS tn,
    tp / nullif(tp + fp, 0) AS precision,
    tp / nullif(tp + fn, 0) AS recall,
    fp / nullif(fp + tn, 0) AS fp_rate,
    coalesce(recall >= 0.9e0 AND fp_rate <= 0.01e0, false) AS meets_target
FROM peaks, range(0, 101, 5) AS cuts(cut)
GROUP BY model_version, cut
