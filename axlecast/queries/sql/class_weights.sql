-- Every example with the size and weight of its class.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY horizon, label) AS class_size
    FROM (
        SELECT unnest(['month', 'day']) AS horizon, seq, unnest([target_month, target_day]) AS label
        FROM repair_labels
        WHERE wagnum IN (SELECT wagnum FROM mileage_readings)
          AND day(month) = 1 AND month BETWEEN DATE '2022-09-01' AND DATE '2023-03-01'
    )
    WHERE label IN (0, 1)
)
SELECT *, sqrt(max(class_size) OVER (PARTITION BY horizon) / class_size) AS weight FROM sized
