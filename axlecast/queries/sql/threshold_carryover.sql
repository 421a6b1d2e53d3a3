-- Each month's F1 at the threshold that was best over all earlier months.
WITH outcomes AS $monthly_threshold_outcomes,
with_past AS (
    SELECT model, horizon, now.month, threshold,
           coalesce(2 * now.tp / nullif(2 * now.tp + now.fp + now.fn, 0), 0) AS f1_score,
           coalesce(2 * sum(past.tp) / nullif(sum(2 * past.tp + past.fp + past.fn), 0), 0) AS past_f1
    FROM outcomes now
    JOIN outcomes past USING (model, horizon, threshold)
    WHERE past.month < now.month
    GROUP BY ALL
)
SELECT * EXCLUDE (past_f1), max(f1_score) OVER (PARTITION BY model, horizon, month) AS best_f1
FROM with_past
QUALIFY row_number() OVER (PARTITION BY model, horizon, month ORDER BY past_f1 DESC, threshold) = 1
