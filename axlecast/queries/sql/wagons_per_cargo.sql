-- The exact number of wagons that carried each cargo, per month and overall.
SELECT fr_id, coalesce(strftime(plan_date, '%Y-%m'), 'all') AS period,
       count(*) AS report_count,
       count(DISTINCT wagnum) AS wagons
FROM wagon_movements
WHERE isload = 1 AND wagnum IS NOT NULL AND fr_id IS NOT NULL
  AND plan_date BETWEEN DATE '2022-08-01' AND DATE '2023-02-28'
GROUP BY fr_id, ROLLUP (strftime(plan_date, '%Y-%m'))
