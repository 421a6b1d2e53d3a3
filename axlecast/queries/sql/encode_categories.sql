-- Each categorical attribute as its position among the column's distinct values.
SELECT seq, wagnum,
       CASE WHEN rod_id IS NOT NULL THEN dense_rank() OVER (ORDER BY rod_id) - 1 END::INT AS rod_id_code,
       CASE WHEN ownertype IS NOT NULL THEN dense_rank() OVER (ORDER BY ownertype) - 1 END::INT AS ownertype_code,
       CASE WHEN design IS NOT NULL THEN dense_rank() OVER (ORDER BY design) - 1 END::INT AS design_code
FROM wagon_params
