-- Wagon-months that are labelled both ways.
SELECT horizon, wagnum, month,
       count(*) FILTER (label = 1) AS positives,
       count(*) FILTER (label = 0) AS negatives,
       last(label ORDER BY seq) AS last_label
FROM (SELECT *, unnest(['month', 'day']) AS horizon, unnest([target_month, target_day]) AS label FROM repair_labels)
WHERE wagnum IS NOT NULL AND day(month) = 1 AND label IN (0, 1)
GROUP BY horizon, wagnum, month
HAVING count(DISTINCT label) = 2
