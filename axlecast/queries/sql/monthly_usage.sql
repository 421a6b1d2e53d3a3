-- Standing and moving entries, speed, distance and closing mileage per wagon and month.
SELECT wagnum, date_trunc('month', repdate)::DATE AS month,
       count(*) FILTER (distance = 0) AS days_zero_speed,
       count(*) FILTER (distance > 0) AS days_speed_non_zero,
       coalesce(max(avg_speed) FILTER (distance > 0), 0) AS speed_day_max,
       coalesce(min(avg_speed) FILTER (distance > 0), 0) AS speed_day_min,
       coalesce(avg(avg_speed) FILTER (distance > 0), 0) AS speed_day_avg,
       coalesce(stddev_samp(avg_speed) FILTER (distance > 0), 0) AS speed_day_std,
       sum(distance) AS distance_sum,
       coalesce(min(distance) FILTER (distance > 0), 0) AS distance_day_min,
       coalesce(max(distance) FILTER (distance > 0), 0) AS distance_day_max,
       coalesce(avg(distance) FILTER (distance > 0), 0) AS distance_day_avg,
       coalesce(stddev_samp(distance) FILTER (distance > 0), 0) AS distance_day_std,
       coalesce(arg_max(ost_prob, row_no), 0) AS max_ost_prob
FROM $fill_daily_mileage
GROUP BY ALL
