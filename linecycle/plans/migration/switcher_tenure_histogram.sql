WITH observations AS (
    SELECT service AS grp,
           round(round(epoch_us(TIMESTAMP '2024-04-01' - start_date) / 86400e6) / 3) AS x,
           10 AS per_unit
    FROM subscriber_month
    WHERE period = 202403 AND movement IN ('ACTIVACION', 'PERMANECE')
      AND subscriber_id IN (SELECT subscriber_id FROM {migration_recurrence})
), settings AS (
    SELECT 10 AS bins
)
SELECT grp AS service, bin, low, high, total FROM {equal_width_bins}
