-- Planned and unplanned repairs per fleet wagon and month.
WITH planned AS (
    SELECT wagnum, date_trunc('month', repdate)::DATE AS month,
           count(planned_repair) AS repair_days,
           coalesce(sum(panel_rows) FILTER (planned_repair), 0)::BIGINT AS plan_repair_count_month
    FROM $panel_rows_per_day
    LEFT JOIN $planned_repair_days USING (wagnum, repdate)
    GROUP BY ALL
)
SELECT planned.*, coalesce(curr_repair_count, 0) AS curr_repair_count
FROM planned
LEFT JOIN $running_repair_counts USING (wagnum, month)
