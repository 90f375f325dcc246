WITH switchers AS (
    SELECT subscriber_id, count(*) AS migrations, min(start_date) AS first_migration, max(start_date) AS last_migration
    FROM subscriber_month
    WHERE movement_type = 'GROSS ADDS MIGRACION'
    GROUP BY subscriber_id
    HAVING count(*) >= 3
)
SELECT subscriber_id, msisdn, migrations, first_migration, last_migration,
       round(epoch_us(TIMESTAMP '2024-04-01' - last_migration) / (3 * 86400e6)) / 10 AS months_since,
       round(epoch_us(last_migration - first_migration) / (3 * 86400e6 * (migrations - 1))) / 10 AS mean_gap,
       (movement IN ('ACTIVACION', 'PERMANECE'))::INT AS active
FROM switchers
JOIN subscriber_month USING (subscriber_id)
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY period DESC, row_id DESC) = 1
