-- Unbroken runs of days without a known reading.
WITH known_days AS (
    SELECT wagnum, repdate, arg_min(ost_prob, seq) AS opening, arg_max(ost_prob, seq) AS closing
    FROM $known_readings
    GROUP BY ALL
), gaps AS (
    SELECT wagnum, min(repdate) AS gap_start, max(repdate) AS gap_end, count(*)::INT AS gap_days
    FROM (
        SELECT *, repdate - (row_number() OVER (PARTITION BY wagnum ORDER BY repdate))::INT AS run
        FROM $fleet_days
        ANTI JOIN known_days USING (wagnum, repdate)
    )
    GROUP BY wagnum, run
)
SELECT gaps.*, b.closing AS value_before, a.opening AS value_after,
       CASE WHEN b.closing < a.opening THEN 0 ELSE b.closing - a.opening END AS hidden_distance
FROM gaps
LEFT JOIN known_days b ON b.wagnum = gaps.wagnum AND b.repdate = gap_start - 1
LEFT JOIN known_days a ON a.wagnum = gaps.wagnum AND a.repdate = gap_end + 1
