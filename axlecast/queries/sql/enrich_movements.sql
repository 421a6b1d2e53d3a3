-- Distinct movement reports with their cargo's attributes.
SELECT wagnum, plan_date AS repdate, isload, m.fr_id, last_fr_id, fr_class, skoroport, naval, nasip,
       min(seq) AS first_seq
FROM wagon_movements m
LEFT JOIN cargo_types c ON m.fr_id IS NOT DISTINCT FROM c.fr_id
WHERE wagnum IS NOT NULL
GROUP BY ALL
