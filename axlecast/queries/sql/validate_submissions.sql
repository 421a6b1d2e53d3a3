-- Every handed-in line, parsed, with its status.
WITH parsed AS (
    SELECT seq, file_name, wagnum,
           CASE WHEN regexp_full_match(month, ' *[0-9]{4}-[0-9]{2}-01 *') AND trim(month, ' ') >= '0001'
                THEN try_cast(trim(month, ' ') AS DATE) END AS month,
           CASE trim(target_month, ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS target_month,
           CASE trim(target_day, ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS target_day
    FROM submissions
), checked AS (
    SELECT *,
           CASE WHEN wagnum IS NULL OR month IS NULL THEN 'bad_key'
                WHEN target_month IS NULL OR target_day IS NULL THEN 'bad_target' END AS fault
    FROM parsed
)
SELECT * EXCLUDE (fault),
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN seq < max(seq) OVER (PARTITION BY file_name, wagnum, month, fault) THEN 'superseded'
            ELSE 'ok' END AS status
FROM checked
