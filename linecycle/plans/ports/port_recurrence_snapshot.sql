WITH careers AS (
    SELECT msisdn,
           count(*) OVER career AS ports,
           min(created) OVER career AS first_port,
           created AS last_port,
           holder AS last_holder,
           donor AS last_donor
    FROM (SELECT DISTINCT * FROM port_event WHERE created <= TIMESTAMP '2024-02-29')
    WINDOW career AS (PARTITION BY msisdn)
    QUALIFY row_number() OVER (career ORDER BY created DESC, port_id DESC) = 1 AND ports >= 3
), standing AS (
    SELECT msisdn, movement
    FROM subscriber_month
    WHERE period <= 202402
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY period DESC, row_id DESC) = 1
)
SELECT msisdn, 202402 AS period, ports, first_port, last_port, last_holder, last_donor,
       round(epoch_us(TIMESTAMP '2024-02-29' - last_port) / (3 * 86400e6)) / 10 AS months_since,
       round(epoch_us(last_port - first_port) / (3 * 86400e6 * (ports - 1))) / 10 AS mean_gap,
       if(movement IS NOT NULL, 1, 0) AS in_base,
       if(movement IN ('ACTIVACION', 'PERMANECE'), 1, 0) AS active
FROM careers
LEFT JOIN standing USING (msisdn)
