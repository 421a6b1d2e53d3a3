-- Labels against recorded planned repairs, per horizon and month.
WITH by_horizon AS (
    SELECT wagnum, month,
           unnest(['month', 'day']) AS horizon,
           unnest([target_month, target_day]) AS label,
           unnest([last_day(month), month + 9]) AS until
    FROM repair_labels
    WHERE wagnum IS NOT NULL AND day(month) = 1
), checked AS (
    SELECT *, EXISTS (FROM planned_repairs p WHERE p.wagnum = l.wagnum AND rem_month BETWEEN l.month AND until)
                  AS recorded
    FROM by_horizon l
    WHERE label IN (0, 1)
)
SELECT horizon, month,
       count(*) FILTER (label = 1 AND recorded) AS confirmed,
       count(*) FILTER (label = 1 AND NOT recorded) AS label_only,
       count(*) FILTER (label = 0 AND recorded) AS record_only,
       count(*) FILTER (label = 0 AND NOT recorded) AS neither,
       (confirmed + neither) / count(*) AS agreement
FROM checked
GROUP BY horizon, month
