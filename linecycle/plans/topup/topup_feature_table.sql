WITH run_days (d) AS (
    VALUES (DATE '2024-03-20')
)
SELECT * EXCLUDE (pred_ymd, label) FROM {labelled_topup_features}
