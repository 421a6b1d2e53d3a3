-- The training table as one example per horizon.
SELECT * FROM (
    SELECT unnest(['month', 'day']) AS horizon, seq, wagnum, label_month,
           unnest([target_month, target_day]) AS label,
           list_value(*COLUMNS(* EXCLUDE (seq, wagnum, label_month, target_month, target_day, feature_month)))::DOUBLE[]
               AS features
    FROM $training_table
)
WHERE label IN (0, 1)
