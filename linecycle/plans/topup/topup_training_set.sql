WITH run_days (d) AS (
    VALUES (DATE '2024-02-03'), (DATE '2024-02-26')
)
SELECT * FROM {labelled_topup_features}
