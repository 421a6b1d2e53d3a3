-- Attributes, ages and the share of the norm left per wagon and month.
SELECT wagnum, month, rod_id, gruz, cnsi_volumek, tara, cnsi_probeg_dr, cnsi_probeg_kr, ownertype,
       CASE WHEN norma_km = 0 THEN 1 WHEN versions IS NOT NULL THEN 0 END AS is_probeg,
       CASE WHEN norma_km = 0 THEN 1 ELSE max_ost_prob / norma_km END AS ost_percent,
       (srok_sl - month) / 365 AS last_age,
       (month - date_build) / 365 AS age,
       CASE WHEN srok_sl < month THEN 1 ELSE 0 END AS over_age
FROM $monthly_usage
LEFT JOIN $latest_wagon_params USING (wagnum)
