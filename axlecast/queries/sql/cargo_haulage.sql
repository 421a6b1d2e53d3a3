-- Loaded runs per cargo and month.
SELECT fr_id, month,
       count(*) AS loaded_days,
       count(DISTINCT wagnum) AS wagons,
       sum(distance) AS distance_sum,
       median(distance) AS distance_median,
       first(wagnum ORDER BY wagon_total DESC, wagnum) AS top_wagnum
FROM (
    SELECT *, sum(distance) OVER (PARTITION BY fr_id, month, wagnum) AS wagon_total
    FROM $entries_with_load
    WHERE distance > 0 AND isload = 1
)
GROUP BY fr_id, month
