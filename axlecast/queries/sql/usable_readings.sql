-- Readings of a wagon that lie in the period and are filed under the right month; NaN is null.
SELECT seq, wagnum, repdate, CASE WHEN NOT isnan(ost_prob) THEN ost_prob END AS ost_prob
FROM mileage_readings
WHERE wagnum IS NOT NULL
  AND repdate BETWEEN DATE '2022-08-01' AND DATE '2023-02-28'
  AND month = month(repdate)
