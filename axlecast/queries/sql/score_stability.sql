-- Mean minus spread of each forecaster's monthly average precision.
WITH months AS (
    SELECT model, horizon, coalesce(avg(precision) FILTER (label = 1), 0) AS ap
    FROM (
        SELECT *, avg(label) OVER (PARTITION BY model, horizon, month ORDER BY score DESC) AS precision
        FROM $scored_labels
    )
    GROUP BY model, horizon, month
)
SELECT model, horizon, count(*) AS folds, avg(ap) AS mean_ap, stddev_pop(ap) AS std_ap, mean_ap - std_ap AS objective,
       row_number() OVER (PARTITION BY horizon ORDER BY round(avg(ap) - stddev_pop(ap), 12) DESC, model) = 1 AS selected
FROM months
GROUP BY model, horizon
