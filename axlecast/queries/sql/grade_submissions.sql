-- Each handed-in file's faults and score.
WITH truth AS (
    SELECT wagnum, month, target_month AS true_month, target_day AS true_day, 'ok' AS status
    FROM repair_labels
    WHERE wagnum IS NOT NULL AND day(month) = 1 AND target_month IN (0, 1) AND target_day IN (0, 1)
    QUALIFY seq = max(seq) OVER (PARTITION BY wagnum, month)
)
SELECT file_name,
       count(*) FILTER (status <> 'ok') AS rejected,
       count(true_month) AS matched,
       count(*) - rejected - matched AS unknown,
       (SELECT count(*) FROM truth) - matched AS missing,
       coalesce(2 * sum(target_month * true_month) / nullif(sum(target_month + true_month), 0), 0) AS f1_month,
       coalesce(2 * sum(target_day * true_day) / nullif(sum(target_day + true_day), 0), 0) AS f1_day,
       (f1_month + f1_day) / 2 AS score,
       rejected = 0 AND matched = (SELECT count(*) FROM truth) AS accepted
FROM $validate_submissions
LEFT JOIN truth USING (wagnum, month, status)
GROUP BY file_name
