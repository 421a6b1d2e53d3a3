-- Each wagon's attributes in its last batch, and how many batches changed them.
WITH per_batch AS (
    SELECT *, row(rod_id, gruz, cnsi_volumek, tara, cnsi_probeg_dr, cnsi_probeg_kr, ownertype, norma_km,
                  date_build, srok_sl, design) AS attributes
    FROM $param_versions
    QUALIFY seq = max(seq) OVER (PARTITION BY wagnum, batch)
), compared AS (
    SELECT *, row_number() OVER by_batch > 1 AND attributes IS DISTINCT FROM lag(attributes) OVER by_batch AS changed
    FROM per_batch
    WINDOW by_batch AS (PARTITION BY wagnum ORDER BY batch)
)
SELECT * EXCLUDE (seq, batch, attributes, changed),
       min(batch) OVER wagon AS first_batch,
       max(batch) OVER wagon AS last_batch,
       count(*) FILTER (changed) OVER wagon AS changes
FROM compared
WINDOW wagon AS (PARTITION BY wagnum)
QUALIFY batch = last_batch
