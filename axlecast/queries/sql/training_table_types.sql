-- The narrowest type for each numeric column of the training table.
WITH numbers AS (
    SELECT * EXCLUDE (label_month, feature_month) FROM $training_table
), ranges AS (
    SELECT column_name, min(value) AS min_value, max(value) AS max_value
    FROM (SELECT COLUMNS(*)::DOUBLE FROM numbers) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    GROUP BY ALL
), types AS (
    SELECT column_name, replace(lower(type), 'integer', 'int') AS old_type
    FROM (SELECT typeof(min(COLUMNS(*))) FROM numbers) UNPIVOT (type FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, old_type,
       CASE WHEN min_value IS NULL THEN old_type
            WHEN old_type = 'double'
                THEN CASE WHEN greatest(-min_value, max_value) < 3.4028234663852886e38 THEN 'float' ELSE 'double' END
            WHEN min_value > -128 AND max_value < 127 THEN 'tinyint'
            WHEN min_value > -32768 AND max_value < 32767 THEN 'smallint'
            WHEN min_value > -2147483648 AND max_value < 2147483647 THEN 'int'
            ELSE 'bigint' END AS new_type,
       min_value, max_value
FROM types
LEFT JOIN ranges USING (column_name)
