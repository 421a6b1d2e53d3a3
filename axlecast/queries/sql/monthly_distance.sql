-- Distance, moving entries and closing mileage per wagon and month, from the readings alone.
SELECT wagnum, date_trunc('month', repdate)::DATE AS month,
       sum(distance) AS distance_sum,
       count(*) FILTER (distance > 0) AS days_speed_non_zero,
       arg_max(ost_prob, row_no) FILTER (origin <> 'norm') AS month_ost_prob
FROM $fill_daily_mileage
GROUP BY ALL
