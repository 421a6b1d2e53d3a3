-- Decision quality at every threshold of the grid.
SELECT *,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM (
    SELECT model, horizon, grid_index, threshold, sum(tp)::BIGINT AS tp, sum(fp)::BIGINT AS fp, sum(fn)::BIGINT AS fn
    FROM $monthly_threshold_outcomes
    GROUP BY ALL
)
