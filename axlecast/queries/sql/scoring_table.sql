-- Every request, with February's features if it is for March.
SELECT seq, r.wagnum, r.month, f.month AS feature_month, f.* EXCLUDE (wagnum, month, month_to_predict)
FROM forecast_requests r
LEFT JOIN (SELECT * FROM $monthly_features WHERE month_to_predict = DATE '2023-03-01') f
    ON r.wagnum = f.wagnum AND r.month = f.month_to_predict
