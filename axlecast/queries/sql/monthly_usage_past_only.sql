-- Monthly usage of the mileage as it was known on each day.
SELECT wagnum, date_trunc('month', repdate)::DATE AS month,
       count(*) FILTER (distance = 0) AS days_zero_speed,
       count(*) FILTER (distance > 0) AS days_speed_non_zero,
       coalesce(max(distance / 24) FILTER (distance > 0), 0) AS speed_day_max,
       coalesce(min(distance / 24) FILTER (distance > 0), 0) AS speed_day_min,
       coalesce(avg(distance / 24) FILTER (distance > 0), 0) AS speed_day_avg,
       coalesce(stddev_samp(distance / 24) FILTER (distance > 0), 0) AS speed_day_std,
       sum(distance) AS distance_sum,
       coalesce(min(distance) FILTER (distance > 0), 0) AS distance_day_min,
       coalesce(max(distance) FILTER (distance > 0), 0) AS distance_day_max,
       coalesce(avg(distance) FILTER (distance > 0), 0) AS distance_day_avg,
       coalesce(stddev_samp(distance) FILTER (distance > 0), 0) AS distance_day_std,
       coalesce(arg_max(ost_prob, repdate), max(CASE WHEN norma_km = 0 THEN 1000000 ELSE norma_km END), 0)
           AS max_ost_prob
FROM $fill_mileage_past_only
LEFT JOIN $latest_wagon_params USING (wagnum)
GROUP BY ALL
