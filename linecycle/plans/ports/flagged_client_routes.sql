SELECT service, port_origin, port_destination,
       count(*) AS total,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY service, port_origin) AS pct
FROM subscriber_month
WHERE movement = 'DESCONEXION' AND client_key NOT IN (-1, -2)
  AND client_key IN (SELECT client_key FROM subscriber_month WHERE client_flagged = 1)
GROUP BY service, port_origin, port_destination
