-- All features per wagon and month.
WITH from_panel AS (
    SELECT wagnum, date_trunc('month', repdate)::DATE AS month,
           count(*) FILTER (distance = 0) AS days_zero_speed,
           count(*) FILTER (planned_repair) AS plan_repair_count_month,
           coalesce(sum(isload) FILTER (distance > 0), 0)::BIGINT AS days_payload,
           count(DISTINCT fr_id) FILTER (distance > 0) AS uniq_payload
    FROM $daily_panel
    GROUP BY ALL
)
SELECT u.* REPLACE (from_panel.days_zero_speed AS days_zero_speed),
       plan_repair_count_month, days_payload, uniq_payload,
       coalesce(curr_repair_count, 0) AS curr_repair_count,
       a.* EXCLUDE (wagnum, month),
       (month + INTERVAL 1 MONTH)::DATE AS month_to_predict
FROM $monthly_usage u
JOIN from_panel USING (wagnum, month)
JOIN $monthly_wagon_attributes a USING (wagnum, month)
LEFT JOIN $running_repair_counts USING (wagnum, month)
