-- Every fleet wagon-day with its readings, its movement reports and the panel rows that they make.
SELECT wagnum, repdate,
       coalesce(r.n, 0) AS reading_rows,
       coalesce(m.n, 0) AS movement_rows,
       coalesce(r.n, 1) * coalesce(m.n, 1) AS panel_rows
FROM $fleet_days
LEFT JOIN (SELECT wagnum, repdate, count(*) AS n FROM $usable_readings GROUP BY ALL) r USING (wagnum, repdate)
LEFT JOIN (SELECT wagnum, repdate, count(*) AS n FROM $enrich_movements GROUP BY ALL) m USING (wagnum, repdate)
