-- Every exported row, numbered and typed. A bad value is one that is given but cannot be cast.
WITH exported AS (
    SELECT 'mileage_readings' AS source, * FROM export_mileage_readings
    UNION ALL BY NAME SELECT 'wagon_movements' AS source, * FROM export_wagon_movements
    UNION ALL BY NAME SELECT 'cargo_types' AS source, * FROM export_cargo_types
    UNION ALL BY NAME SELECT * FROM export_wagon_records
                      WHERE source IN ('wagon_params', 'planned_repairs', 'running_repairs')
    UNION ALL BY NAME SELECT * RENAME (month AS month_date) FROM export_wagon_months
                      WHERE source IN ('repair_labels', 'forecast_requests')
), typed AS (
    SELECT source, row_number() OVER (PARTITION BY source ORDER BY batch, file_name, place) AS seq, batch, file_name,
           list_count([nullif(e.month, 'NaN'), nullif(e.rod_id, 'NaN'), nullif(e.ownertype, 'NaN'),
           nullif(e.hours_out, 'NaN'), nullif(e.isload, 'NaN'), nullif(e.fr_class, 'NaN'), nullif(e.skoroport, 'NaN'),
           nullif(e.naval, 'NaN'), nullif(e.nasip, 'NaN'), nullif(e.target_month, 'NaN'),
           nullif(e.target_day, 'NaN')]) + list_count([nullif(e.date_build, ''), nullif(e.srok_sl, ''),
           nullif(e.month_date, '')]) AS given,
           wagnum,
           e.repdate::DATE AS repdate,
           CASE WHEN e.month = round(e.month) THEN try_cast(e.month AS BIGINT) END AS month,
           nullif(e.ost_prob, 'NaN') AS ost_prob,
           CASE WHEN e.rod_id = round(e.rod_id) THEN try_cast(e.rod_id AS INT) END AS rod_id,
           nullif(e.gruz, 'NaN') AS gruz,
           nullif(e.cnsi_volumek, 'NaN') AS cnsi_volumek,
           nullif(e.tara, 'NaN') AS tara,
           nullif(e.cnsi_probeg_dr, 'NaN') AS cnsi_probeg_dr,
           nullif(e.cnsi_probeg_kr, 'NaN') AS cnsi_probeg_kr,
           CASE WHEN e.ownertype = round(e.ownertype) THEN try_cast(e.ownertype AS INT) END AS ownertype,
           nullif(e.norma_km, 'NaN') AS norma_km,
           CASE WHEN try_cast(e.date_build AS DATE)::VARCHAR = e.date_build
                THEN try_cast(e.date_build AS DATE) END AS date_build,
           CASE WHEN try_cast(e.srok_sl AS DATE)::VARCHAR = e.srok_sl
                THEN try_cast(e.srok_sl AS DATE) END AS srok_sl,
           design,
           e.rem_month::DATE AS rem_month,
           st_id_send,
           st_id_rem,
           nullif(e.distance, 'NaN') AS distance,
           fault_code,
           CASE WHEN e.hours_out = round(e.hours_out) THEN try_cast(e.hours_out AS INT) END AS hours_out,
           remark,
           e.plan_date::DATE AS plan_date,
           CASE WHEN e.isload = round(e.isload) THEN try_cast(e.isload AS INT) END AS isload,
           fr_id,
           last_fr_id,
           st_id,
           CASE WHEN e.fr_class = round(e.fr_class) THEN try_cast(e.fr_class AS INT) END AS fr_class,
           CASE WHEN e.skoroport = round(e.skoroport) THEN try_cast(e.skoroport AS INT) END AS skoroport,
           CASE WHEN e.naval = round(e.naval) THEN try_cast(e.naval AS INT) END AS naval,
           CASE WHEN e.nasip = round(e.nasip) THEN try_cast(e.nasip AS INT) END AS nasip,
           CASE WHEN try_cast(e.month_date AS DATE)::VARCHAR = e.month_date
                THEN try_cast(e.month_date AS DATE) END AS month_date,
           CASE WHEN e.target_month = round(e.target_month) THEN try_cast(e.target_month AS INT) END AS target_month,
           CASE WHEN e.target_day = round(e.target_day) THEN try_cast(e.target_day AS INT) END AS target_day
    FROM exported e
)
SELECT source, seq, batch, file_name,
       (given - list_count([month, rod_id, ownertype, hours_out, isload, fr_class, skoroport, naval, nasip,
           target_month, target_day]) - list_count([date_build, srok_sl, month_date]))::INT AS bad_values,
       * EXCLUDE (source, seq, batch, file_name, given)
FROM typed
