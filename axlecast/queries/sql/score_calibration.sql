-- Mean score and real repair rate in each tenth of the scale.
SELECT model, horizon, least(floor(score * 10), 9)::INT AS band,
       count(*) AS pair_count, avg(score) AS mean_score, avg(label) AS repair_rate
FROM $scored_labels
GROUP BY ALL
