-- Distinct unplanned repairs per wagon and month.
SELECT wagnum, date_trunc('month', rem_month)::DATE AS month,
       count(*) AS repair_count,
       count(*) FILTER (day(rem_month) = 1) AS curr_repair_count
FROM (SELECT DISTINCT * EXCLUDE (batch) FROM running_repairs)
WHERE wagnum IS NOT NULL AND rem_month IS NOT NULL
GROUP BY ALL
