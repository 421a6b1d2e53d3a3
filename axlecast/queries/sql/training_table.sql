-- Every label with the features of the month before.
SELECT seq, l.wagnum, l.month AS label_month, target_month, target_day, f.month AS feature_month,
       f.* EXCLUDE (wagnum, month, month_to_predict)
FROM repair_labels l
JOIN $monthly_features f ON l.wagnum = f.wagnum AND l.month = f.month_to_predict
