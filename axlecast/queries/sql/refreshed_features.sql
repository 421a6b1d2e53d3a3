-- The features of all deliveries, beside what the first delivery alone gave up to January.
WITH first_readings AS (
    SELECT * REPLACE (CASE WHEN repdate < DATE '2023-02-01' THEN repdate END AS repdate)
    FROM mileage_readings
    WHERE batch = 1
), first_params AS (
    SELECT * FROM wagon_params WHERE batch = 1
), first_usage AS (
    WITH mileage_readings AS (FROM first_readings), wagon_params AS (FROM first_params)
    SELECT * FROM $monthly_usage WHERE month < DATE '2023-02-01'
)
SELECT f.* EXCLUDE (month_to_predict),
       first_usage.wagnum IS NULL AS is_new,
       first_usage.distance_sum AS old_distance_sum,
       first_usage.max_ost_prob AS old_max_ost_prob
FROM $monthly_features f
LEFT JOIN first_usage USING (wagnum, month)
