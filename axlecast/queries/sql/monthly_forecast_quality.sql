-- Decision quality per forecaster, horizon and month.
SELECT model, horizon, month,
       count(*) FILTER (decision = 1 AND label = 1) AS tp,
       count(*) FILTER (decision = 1 AND label = 0) AS fp,
       count(*) FILTER (decision = 0 AND label = 1) AS fn,
       count(*) FILTER (decision = 0 AND label = 0) AS tn,
       coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1_score
FROM $scored_labels
GROUP BY model, horizon, month
