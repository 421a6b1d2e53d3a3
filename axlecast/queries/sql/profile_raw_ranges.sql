-- Range and missing values of every numeric column.
WITH cells AS (
    SELECT 'mileage_readings' AS source, *
    FROM (SELECT COLUMNS(* EXCLUDE (repdate))::DOUBLE FROM mileage_readings)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wagon_params', *
    FROM (SELECT COLUMNS(* EXCLUDE (date_build, srok_sl, design))::DOUBLE FROM wagon_params)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'planned_repairs', *
    FROM (SELECT COLUMNS(* EXCLUDE (rem_month))::DOUBLE FROM planned_repairs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'running_repairs', *
    FROM (SELECT COLUMNS(* EXCLUDE (rem_month, fault_code, remark))::DOUBLE FROM running_repairs)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'wagon_movements', *
    FROM (SELECT COLUMNS(* EXCLUDE (plan_date))::DOUBLE FROM wagon_movements)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'cargo_types', *
    FROM (SELECT COLUMNS(*)::DOUBLE FROM cargo_types)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
)
SELECT source, column_name,
       count(*) AS row_count,
       count(*) FILTER (value IS NULL OR isnan(value)) AS missing_count,
       min(value) FILTER (NOT isnan(value)) AS min_value,
       max(value) FILTER (NOT isnan(value)) AS max_value
FROM cells
GROUP BY ALL
