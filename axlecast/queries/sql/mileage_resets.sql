-- Rises of the counter with the latest planned repair up to their day.
WITH rises AS (
    SELECT *, ost_prob - lag(ost_prob) OVER (PARTITION BY wagnum ORDER BY repdate, seq) AS rise
    FROM $known_readings
    QUALIFY rise > 0
), explained AS (
    SELECT *, (SELECT max(rem_month) FROM planned_repairs p WHERE p.wagnum = r.wagnum AND rem_month <= repdate)
                  AS repair_date
    FROM rises r
)
SELECT *, (repdate - repair_date)::INT AS days_since_repair FROM explained
