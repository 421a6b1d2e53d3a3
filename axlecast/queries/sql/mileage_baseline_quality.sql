-- The quality of ranking wagons by their share of mileage left.
WITH labelled AS (
    SELECT unnest(['month', 'day']) AS horizon, unnest([target_month, target_day]) AS label, ost_percent
    FROM repair_labels l
    JOIN $monthly_wagon_attributes a ON l.wagnum = a.wagnum AND l.month = a.month + INTERVAL 1 MONTH
    WHERE ost_percent IS NOT NULL
), ranked AS (
    SELECT *,
           avg(label) OVER up_to AS precision,
           2 * sum(label) OVER up_to / (count(*) OVER up_to + sum(label) OVER (PARTITION BY horizon)) AS f1
    FROM labelled
    WHERE label IN (0, 1)
    WINDOW up_to AS (PARTITION BY horizon ORDER BY ost_percent)
)
SELECT horizon,
       count(*) AS examples,
       sum(label)::BIGINT AS positives,
       coalesce(avg(precision) FILTER (label = 1), 0) AS average_precision,
       max(f1) AS best_f1,
       first(ost_percent ORDER BY f1 DESC, ost_percent) AS best_cutoff
FROM ranked
GROUP BY horizon
