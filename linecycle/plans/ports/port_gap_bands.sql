-- Stays are in microseconds, and a month is 30 days.
WITH stays AS (
    SELECT msisdn,
           coalesce(epoch_us(lead(created) OVER (PARTITION BY msisdn ORDER BY created) - created),
                    round(epoch_us(TIMESTAMP '2024-03-17' - created) / (30 * 86400e6)) * 30 * 86400e6) AS stay
    FROM (SELECT DISTINCT * FROM port_event WHERE created <= TIMESTAMP '2024-03-17')
), careers AS (
    SELECT msisdn, count(*) AS ports, round(sum(stay) / (count(*) * 30 * 86400e6)) AS months
    FROM stays
    GROUP BY msisdn
), standing AS (
    SELECT msisdn, 1 AS known, period IN (202402, 202403) AND movement IN ('ACTIVACION', 'PERMANECE') AS present
    FROM subscriber_month
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY period DESC, row_id DESC) = 1
)
SELECT ports,
       CASE WHEN months <= 1 THEN '1' WHEN months = 2 THEN '2' WHEN months = 3 THEN '3'
            WHEN months <= 6 THEN '4-6' ELSE '>6' END AS band,
       coalesce(known, 0) AS in_base,
       coalesce(present::INT, 0) AS active,
       count(*) AS numbers
FROM careers
LEFT JOIN standing USING (msisdn)
GROUP BY ALL
