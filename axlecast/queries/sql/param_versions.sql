-- The attribute rows that name a wagon; NaN is null.
SELECT wagnum, seq, batch, rod_id,
       CASE WHEN NOT isnan(gruz) THEN gruz END AS gruz,
       CASE WHEN NOT isnan(cnsi_volumek) THEN cnsi_volumek END AS cnsi_volumek,
       CASE WHEN NOT isnan(tara) THEN tara END AS tara,
       CASE WHEN NOT isnan(cnsi_probeg_dr) THEN cnsi_probeg_dr END AS cnsi_probeg_dr,
       CASE WHEN NOT isnan(cnsi_probeg_kr) THEN cnsi_probeg_kr END AS cnsi_probeg_kr,
       ownertype,
       CASE WHEN NOT isnan(norma_km) THEN norma_km END AS norma_km,
       date_build, srok_sl, design
FROM wagon_params
WHERE wagnum IS NOT NULL
