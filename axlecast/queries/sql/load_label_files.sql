-- Every label and request with the first fault that it has.
SELECT *,
       CASE WHEN wagnum IS NULL OR month IS NULL THEN 'null_key'
            WHEN day(month) <> 1 THEN 'bad_month'
            WHEN source = 'requests' OR (target_month IN (0, 1) AND target_day IN (0, 1)) THEN 'ok'
            ELSE 'bad_target' END AS status
FROM (
    SELECT 'labels' AS source, seq, wagnum, month, target_month, target_day FROM repair_labels
    UNION ALL SELECT 'requests', seq, wagnum, month, NULL, NULL FROM forecast_requests
)
