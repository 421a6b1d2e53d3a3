-- The mean precision at which a forecaster finds the positives.
SELECT model, horizon,
       count(*) AS pair_count,
       sum(label)::BIGINT AS positives,
       coalesce(avg(precision) FILTER (label = 1), 0) AS average_precision
FROM (SELECT *, avg(label) OVER (PARTITION BY model, horizon ORDER BY score DESC) AS precision FROM $scored_labels)
GROUP BY model, horizon
