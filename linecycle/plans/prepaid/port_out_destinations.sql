SELECT period, quality, port_destination,
       count(*) AS total,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY period, quality) AS pct
FROM {prepaid_port_outs}
GROUP BY period, quality, port_destination
