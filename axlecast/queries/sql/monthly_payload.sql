-- Loaded moving days and different cargoes per wagon and month.
SELECT wagnum, month,
       coalesce(sum(isload) FILTER (distance > 0), 0)::BIGINT AS days_payload,
       count(DISTINCT fr_id) FILTER (distance > 0) AS uniq_payload
FROM $entries_with_load
GROUP BY ALL
