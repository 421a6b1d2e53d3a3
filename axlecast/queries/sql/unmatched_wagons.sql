-- Wagons without readings or without attributes.
WITH counts AS (
    SELECT wagnum,
           count(*) FILTER (source = 'readings') AS reading_rows,
           count(*) FILTER (source = 'params') AS param_rows,
           count(*) FILTER (source = 'planned') AS planned_rows,
           count(*) FILTER (source = 'running') AS running_rows,
           count(*) FILTER (source = 'movements') AS movement_rows,
           count(*) FILTER (source = 'labels') AS label_rows,
           count(*) FILTER (source = 'requests') AS request_rows
    FROM (
        SELECT wagnum, 'readings' AS source FROM mileage_readings
        UNION ALL SELECT wagnum, 'params' FROM wagon_params
        UNION ALL SELECT wagnum, 'planned' FROM planned_repairs
        UNION ALL SELECT wagnum, 'running' FROM running_repairs
        UNION ALL SELECT wagnum, 'movements' FROM wagon_movements
        UNION ALL SELECT wagnum, 'labels' FROM repair_labels
        UNION ALL SELECT wagnum, 'requests' FROM forecast_requests
    )
    WHERE wagnum IS NOT NULL
    GROUP BY wagnum
)
SELECT wagnum,
       CASE WHEN reading_rows > 0 THEN 'params' WHEN param_rows > 0 THEN 'readings' ELSE 'both' END AS lacks,
       * EXCLUDE (wagnum)
FROM counts
WHERE reading_rows = 0 OR param_rows = 0
