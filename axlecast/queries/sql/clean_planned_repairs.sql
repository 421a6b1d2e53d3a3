-- The last record of each planned repair.
SELECT seq, wagnum, rem_month, month, st_id_send, st_id_rem,
       coalesce(st_id_send = st_id_rem, false) AS st_send_prem_eq
FROM planned_repairs
WHERE wagnum IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY wagnum, rem_month)
