-- The prepaid side of every migration, with the first day of its month and the length of the stay that it ends.
SELECT *,
       make_date(period // 100, period % 100, 1) AS month_start,
       round((epoch_us(end_date) - epoch_us(start_date)) / 86400e6)::INT AS tenure_days
FROM subscriber_month
WHERE service = 'Prepaid' AND movement_type = 'CHURN MIGRACION'
