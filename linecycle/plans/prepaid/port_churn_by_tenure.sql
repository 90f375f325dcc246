SELECT period,
       CASE WHEN end_date BETWEEN start_date + INTERVAL 30 DAY AND start_date + INTERVAL 60 DAY THEN '2 MESES'
            WHEN end_date BETWEEN start_date + INTERVAL 60 DAY AND start_date + INTERVAL 90 DAY THEN '3 MESES'
            WHEN end_date > start_date + INTERVAL 90 DAY THEN 'MAYOR A 3 MESES'
            ELSE '1 MES' END AS band,
       strftime(start_date, '%Y%m')::INT AS start_period,
       port_origin,
       port_destination,
       count(*) AS total
FROM {prepaid_port_outs}
GROUP BY ALL
