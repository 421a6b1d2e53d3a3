-- Each feature in February against the earlier months.
WITH cells AS (
    SELECT month = DATE '2023-02-01' AS is_latest, feature, value
    FROM (SELECT month, COLUMNS(* EXCLUDE (wagnum, month, month_to_predict))::DOUBLE FROM $monthly_features)
    UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (month))))
)
SELECT feature,
       avg((value IS NULL)::INT) FILTER (NOT is_latest) AS earlier_missing_share,
       avg((value IS NULL)::INT) FILTER (is_latest) AS latest_missing_share,
       avg(value) FILTER (NOT is_latest) AS earlier_mean,
       avg(value) FILTER (is_latest) AS latest_mean,
       stddev_pop(value) FILTER (NOT is_latest) AS earlier_std,
       (latest_mean - earlier_mean) / nullif(earlier_std, 0) AS shift
FROM cells
GROUP BY feature
