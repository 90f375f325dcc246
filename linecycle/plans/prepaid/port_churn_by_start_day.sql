SELECT period,
       start_date::DATE AS start_day,
       count(*) AS total,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY period) AS pct
FROM {prepaid_port_outs}
GROUP BY period, start_day
