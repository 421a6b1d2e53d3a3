-- Wagon-days whose last repair record is filed under the right month.
SELECT wagnum, rem_month AS repdate, true AS planned_repair
FROM $clean_planned_repairs
WHERE month = month(rem_month)
