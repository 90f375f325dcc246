WITH codes AS (
    SELECT msisdn, max(ts::DATE) AS code_day
    FROM line_event
    WHERE kind = 'port_code' AND msisdn IS NOT NULL AND ts::DATE BETWEEN '2023-12-31' AND '2024-02-29'
    GROUP BY msisdn
), port_orders AS (
    SELECT msisdn, max(created::DATE) AS order_day
    FROM port_event
    WHERE donor = 'OWN' AND strftime(created, '%Y%m') IN ('202401', '202402')
    GROUP BY msisdn
)
SELECT msisdn, code_day, order_day,
       1 AS code_sent,
       if(order_day <= code_day, 1, 0) AS port_created,
       (order_day - code_day)::INT AS days_to_order
FROM codes
LEFT JOIN port_orders USING (msisdn)
