-- Each wagon's dated attributes as periods of validity.
WITH daily AS (
    SELECT wagnum, valid_from, v.* EXCLUDE (wagnum, batch),
           row(rod_id, gruz, cnsi_volumek, tara, cnsi_probeg_dr, cnsi_probeg_kr, ownertype, norma_km,
               date_build, srok_sl, design) AS attributes
    FROM $param_versions v
    JOIN wagon_param_dates USING (seq)
    WHERE valid_from IS NOT NULL
    QUALIFY seq = max(seq) OVER (PARTITION BY wagnum, valid_from)
), changes AS (
    SELECT * EXCLUDE (attributes)
    FROM daily
    QUALIFY attributes IS DISTINCT FROM lag(attributes) OVER (PARTITION BY wagnum ORDER BY valid_from)
)
SELECT wagnum, valid_from, lead(valid_from) OVER (PARTITION BY wagnum ORDER BY valid_from) - 1 AS valid_to,
       * EXCLUDE (wagnum, valid_from)
FROM changes
