-- Rows and keys per source and batch.
WITH delivered AS (
    SELECT 'mileage_readings' AS source, batch, wagnum AS key FROM mileage_readings
    UNION ALL SELECT 'wagon_params', batch, wagnum FROM wagon_params
    UNION ALL SELECT 'planned_repairs', batch, wagnum FROM planned_repairs
    UNION ALL SELECT 'running_repairs', batch, wagnum FROM running_repairs
    UNION ALL SELECT 'wagon_movements', batch, wagnum FROM wagon_movements
    UNION ALL SELECT 'cargo_types', batch, fr_id FROM cargo_types
)
SELECT source, batch,
       count(*) AS row_count,
       count(*) - count(key) AS null_key_rows,
       count(DISTINCT key) AS key_count,
       count(DISTINCT key) FILTER (batch = first_batch) AS new_key_count
FROM (SELECT *, min(batch) OVER (PARTITION BY source, key) AS first_batch FROM delivered)
GROUP BY source, batch
