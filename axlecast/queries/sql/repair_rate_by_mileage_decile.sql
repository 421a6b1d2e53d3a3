-- Repair rates in ten equally large groups by mileage left.
SELECT decile,
       count(*) AS examples,
       min(max_ost_prob) AS min_ost_prob,
       max(max_ost_prob) AS max_ost_prob,
       avg(target_month) AS month_rate,
       avg(target_day) AS day_rate
FROM (
    SELECT *, (1 + 10 * (row_number() OVER (ORDER BY max_ost_prob, seq) - 1) // count(*) OVER ())::INT AS decile
    FROM repair_labels l
    JOIN $monthly_usage u ON l.wagnum = u.wagnum AND l.month = u.month + INTERVAL 1 MONTH
    WHERE target_month IN (0, 1) AND target_day IN (0, 1)
)
GROUP BY decile
