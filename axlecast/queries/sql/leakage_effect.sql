-- Ranking by filled and by past-only month-end mileage.
WITH labelled AS (
    SELECT unnest(['month', 'day']) AS horizon, unnest([target_month, target_day]) AS label,
           u.max_ost_prob AS filled, p.ost_prob AS past_only
    FROM repair_labels l
    JOIN $monthly_usage u ON l.wagnum = u.wagnum AND l.month = u.month + INTERVAL 1 MONTH
    JOIN $fill_mileage_past_only p ON l.wagnum = p.wagnum AND l.month = p.repdate + 1
    WHERE p.ost_prob IS NOT NULL
), ranked AS (
    SELECT *, avg(label) OVER (PARTITION BY horizon, filling ORDER BY mileage) AS precision
    FROM labelled UNPIVOT (mileage FOR filling IN (filled, past_only))
    WHERE label IN (0, 1)
)
SELECT horizon, filling,
       count(*) AS examples,
       sum(label)::BIGINT AS positives,
       coalesce(avg(precision) FILTER (label = 1), 0) AS average_precision
FROM ranked
GROUP BY horizon, filling
