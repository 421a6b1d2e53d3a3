-- Use, age and repair load by wagon type, ownership and month.
SELECT rod_id, ownertype, month,
       count(*) AS wagons,
       count(*) FILTER (days_speed_non_zero = 0) AS idle_wagons,
       count(*) FILTER (over_age = 1) AS over_age_wagons,
       sum(distance_sum) AS distance_sum,
       sum(plan_repair_count_month)::BIGINT AS planned_repairs,
       sum(curr_repair_count)::BIGINT AS running_repairs,
       sum(days_payload) / nullif(sum(days_speed_non_zero), 0) AS loaded_share,
       1000000 * sum(curr_repair_count) / nullif(sum(distance_sum), 0) AS repairs_per_million_km
FROM $monthly_features
GROUP BY rod_id, ownertype, month
