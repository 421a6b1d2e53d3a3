-- One entry per reading and per day without one, with the gaps filled.
WITH entries AS (
    SELECT wagnum, repdate, ost_prob AS own,
           row_number() OVER timeline AS row_no,
           lead(ost_prob IGNORE NULLS) OVER timeline AS later,
           lag(ost_prob IGNORE NULLS) OVER timeline AS earlier
    FROM $fleet_days
    LEFT JOIN $usable_readings USING (wagnum, repdate)
    WINDOW timeline AS (PARTITION BY wagnum ORDER BY repdate, seq)
), filled AS (
    SELECT wagnum, row_no, repdate,
           coalesce(own, later, earlier, CASE WHEN norma_km = 0 THEN 1000000 ELSE norma_km END) AS ost_prob,
           CASE WHEN own IS NOT NULL THEN 'reading'
                WHEN later IS NOT NULL THEN 'next'
                WHEN earlier IS NOT NULL THEN 'previous'
                WHEN norma_km IS NOT NULL THEN 'norm'
                ELSE 'none' END AS origin
    FROM entries
    LEFT JOIN $latest_wagon_params USING (wagnum)
)
SELECT *,
       greatest(lag(ost_prob) OVER (PARTITION BY wagnum ORDER BY row_no) - ost_prob, 0) AS distance,
       distance / 24 AS avg_speed
FROM filled
