-- Months whose last entry takes its value from a later month.
WITH entries AS (
    SELECT *,
           lead(CASE WHEN origin = 'reading' THEN repdate END IGNORE NULLS) OVER timeline AS source_date,
           lag(CASE WHEN origin = 'reading' THEN ost_prob END IGNORE NULLS) OVER timeline AS past_value
    FROM $fill_daily_mileage
    WINDOW timeline AS (PARTITION BY wagnum ORDER BY row_no)
    QUALIFY row_no = max(row_no) OVER (PARTITION BY wagnum, last_day(repdate))
)
SELECT wagnum, date_trunc('month', repdate)::DATE AS month, ost_prob AS filled_value, source_date,
       (source_date - repdate)::INT AS days_ahead, past_value, coalesce(ost_prob > past_value, false) AS shows_reset
FROM entries
WHERE origin = 'next'
