WITH rows_of_riders AS (
    SELECT * FROM subscriber_month WHERE msisdn IN {rider_numbers}
), stays AS (
    SELECT 'active' AS standing, TIMESTAMP '2024-04-01' - start_date AS stay
    FROM rows_of_riders
    WHERE service = 'Postpaid' AND period = 202403 AND movement IN ('ACTIVACION', 'PERMANECE')
    UNION ALL
    SELECT 'left', end_date - start_date FROM rows_of_riders WHERE movement = 'DESCONEXION'
), observations AS (
    SELECT standing AS grp, round(round(epoch_us(stay) / 86400e6) / 3) AS x, 10 AS per_unit FROM stays
), settings AS (
    SELECT 10 AS bins
)
SELECT grp AS standing, bin, low, high, total FROM {equal_width_bins}
