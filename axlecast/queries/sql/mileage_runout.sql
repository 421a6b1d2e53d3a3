-- Each wagon's last mileage, recent pace and remaining days.
WITH steps AS (
    SELECT *, lag(closing) OVER by_day - closing AS run, repdate - lag(repdate) OVER by_day AS days
    FROM (SELECT wagnum, repdate, arg_max(ost_prob, seq) AS closing FROM $known_readings GROUP BY ALL)
    WINDOW by_day AS (PARTITION BY wagnum ORDER BY repdate)
), paces AS (
    SELECT wagnum, sum(run) / sum(days) AS km_per_day
    FROM steps
    WHERE run >= 0 AND repdate >= DATE '2023-01-30'
    GROUP BY wagnum
)
SELECT wagnum, repdate, closing AS ost_prob, km_per_day,
       CASE WHEN closing <= 0 THEN 0 ELSE closing / nullif(km_per_day, 0) END AS days_left
FROM steps
LEFT JOIN paces USING (wagnum)
QUALIFY repdate = max(repdate) OVER (PARTITION BY wagnum)
