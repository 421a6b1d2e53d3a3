-- Every wagon-day with the latest reading known by then.
WITH closing AS (
    SELECT wagnum, repdate AS read_on, arg_max(ost_prob, seq) AS ost_prob FROM $known_readings GROUP BY ALL
)
SELECT d.wagnum, repdate, ost_prob,
       (repdate - read_on)::INT AS days_stale,
       greatest(lag(ost_prob) OVER (PARTITION BY d.wagnum ORDER BY repdate) - ost_prob, 0) AS distance
FROM $fleet_days d
ASOF LEFT JOIN closing c ON d.wagnum = c.wagnum AND repdate >= read_on
