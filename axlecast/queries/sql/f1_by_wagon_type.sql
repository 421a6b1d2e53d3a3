-- Decision quality per forecaster, horizon and wagon type.
SELECT model, horizon, rod_id,
       count(*) FILTER (decision = 1 AND label = 1) AS tp,
       count(*) FILTER (decision = 1 AND label = 0) AS fp,
       count(*) FILTER (decision = 0 AND label = 1) AS fn,
       count(*) FILTER (decision = 0 AND label = 0) AS tn,
       coalesce(tp / nullif(tp + fp, 0), 0) AS precision,
       coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM $scored_labels
LEFT JOIN $latest_wagon_params USING (wagnum)
GROUP BY model, horizon, rod_id
