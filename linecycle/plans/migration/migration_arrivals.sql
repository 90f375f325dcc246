-- The postpaid side of every migration: one row per line and month.
SELECT *
FROM subscriber_month
WHERE service = 'Postpaid' AND movement_type = 'GROSS ADDS MIGRACION'
QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY row_id DESC) = 1
