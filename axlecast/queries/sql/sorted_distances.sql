-- All distances of moving entries in ascending order, per wagon type and month.
SELECT rod_id, date_trunc('month', repdate)::DATE AS month,
       count(*) AS moving_days,
       list(distance ORDER BY distance) AS distances
FROM $fill_daily_mileage
LEFT JOIN $latest_wagon_params USING (wagnum)
WHERE distance > 0
GROUP BY ALL
