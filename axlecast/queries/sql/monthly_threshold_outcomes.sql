-- Each month's outcomes at every threshold of the grid.
SELECT model, horizon, month, grid_index::INT AS grid_index, grid_index * (1 / 999) AS threshold,
       count(*) FILTER (score > grid_index * (1 / 999) AND label = 1) AS tp,
       count(*) FILTER (score > grid_index * (1 / 999) AND label = 0) AS fp,
       count(*) FILTER (score <= grid_index * (1 / 999) AND label = 1) AS fn
FROM (SELECT *, unnest(range(1000)) AS grid_index FROM $scored_labels)
GROUP BY ALL
