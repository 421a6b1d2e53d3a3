-- Logged scores as decisions under the standing thresholds.
SELECT model, wagnum, month,
       CASE WHEN p_month > 0.701702::DOUBLE AND NOT isnan(p_month) THEN 1 ELSE 0 END AS target_month,
       CASE WHEN p_day > 0.655656::DOUBLE AND NOT isnan(p_day) THEN 1 ELSE 0 END AS target_day
FROM outside_scores
