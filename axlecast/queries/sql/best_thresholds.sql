-- The thresholds with the highest F1.
SELECT * EXCLUDE (tp, fp, fn),
       row_number() OVER (PARTITION BY model, horizon ORDER BY f1_score DESC, grid_index) = 1 AS chosen
FROM $threshold_sweep
QUALIFY f1_score = max(f1_score) OVER (PARTITION BY model, horizon)
