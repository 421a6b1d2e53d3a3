-- Mileage entries with the load that was first reported for their day.
SELECT wagnum, date_trunc('month', repdate)::DATE AS month, distance, isload, fr_id
FROM $fill_daily_mileage
LEFT JOIN (
    SELECT wagnum, plan_date AS repdate, isload, fr_id
    FROM wagon_movements
    QUALIFY seq = min(seq) OVER (PARTITION BY wagnum, plan_date)
) USING (wagnum, repdate)
