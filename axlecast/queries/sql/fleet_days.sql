-- Every wagon of the readings on every day of the period.
SELECT wagnum, unnest(generate_series(DATE '2022-08-01', DATE '2023-02-28', INTERVAL 1 DAY))::DATE AS repdate
FROM (SELECT DISTINCT wagnum FROM mileage_readings WHERE wagnum IS NOT NULL)
