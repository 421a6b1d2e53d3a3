-- Every mileage entry paired with every movement report of its day.
WITH paired AS (
    SELECT wagnum, row_number() OVER (PARTITION BY wagnum ORDER BY e.row_no, first_seq) AS row_no,
           repdate, ost_prob, isload, fr_id, coalesce(planned_repair, false) AS planned_repair
    FROM $fill_daily_mileage e
    LEFT JOIN $enrich_movements USING (wagnum, repdate)
    LEFT JOIN $planned_repair_days USING (wagnum, repdate)
)
SELECT wagnum, row_no, repdate, ost_prob,
       greatest(lag(ost_prob) OVER (PARTITION BY wagnum ORDER BY row_no) - ost_prob, 0) AS distance,
       distance / 24 AS avg_speed,
       first_value(ost_prob) OVER (PARTITION BY wagnum, last_day(repdate) ORDER BY row_no DESC) AS month_ost_prob,
       isload, fr_id, planned_repair
FROM paired
