-- The faulty readings with their reasons.
WITH checked AS (
    SELECT *,
           CASE WHEN wagnum IS NULL THEN 'null_wagon'
                WHEN repdate IS NULL THEN 'null_date'
                WHEN repdate NOT BETWEEN DATE '2022-08-01' AND DATE '2023-02-28' THEN 'out_of_period'
                WHEN month IS DISTINCT FROM month(repdate) THEN 'month_mismatch'
                WHEN ost_prob IS NULL OR isnan(ost_prob) THEN 'no_value' END AS fault
    FROM mileage_readings
)
SELECT seq, batch, wagnum, repdate,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_number() OVER same_day = 1 THEN NULL
            WHEN ost_prob = first_value(ost_prob) OVER same_day THEN 'repeat'
            ELSE 'conflict' END AS reason
FROM checked
WINDOW same_day AS (PARTITION BY wagnum, repdate, fault ORDER BY seq)
QUALIFY reason IS NOT NULL
