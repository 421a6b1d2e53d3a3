-- Every pair of a valid score and a valid label, with the decision under the standing threshold.
SELECT *, (score > fixed_threshold)::INT AS decision
FROM (
    SELECT model, wagnum, month,
           unnest(['month', 'day']) AS horizon,
           unnest([p_month, p_day]) AS score,
           unnest([target_month, target_day]) AS label,
           unnest([0.701702, 0.655656])::DOUBLE AS fixed_threshold
    FROM outside_scores
    JOIN repair_labels USING (wagnum, month)
)
WHERE score BETWEEN 0 AND 1 AND NOT isnan(score) AND label IN (0, 1)
