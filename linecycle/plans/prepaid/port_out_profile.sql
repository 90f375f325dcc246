WITH leavers AS {prepaid_port_outs},
spending AS (
    SELECT row_id,
           count(event_id) AS recharges,
           coalesce(sum(amount), 0) AS amount,
           count(*) FILTER (ts BETWEEN end_date - INTERVAL 30 DAY AND end_date) AS recharges_30,
           coalesce(sum(amount) FILTER (ts BETWEEN end_date - INTERVAL 30 DAY AND end_date), 0) AS amount_30
    FROM leavers l
    LEFT JOIN recharge r ON r.subscriber_id = l.subscriber_id AND r.service = 'Prepaid'
    GROUP BY row_id
)
SELECT row_id, l.subscriber_id, msisdn, period, port_origin, port_destination, dealer_name, region, city,
       tenure_days, recharges, amount, recharges_30, amount_30,
       coalesce(quality, 0) AS quality,
       CASE left(p.rfm_segment, 1) WHEN '1' THEN 'Gross' WHEN '2' THEN 'Recurrente'
                                   WHEN '3' THEN 'Esporadico' WHEN '4' THEN 'Sin ingresos' END AS rfm_class
FROM leavers l
JOIN spending USING (row_id)
LEFT JOIN dealer USING (dealer_key)
LEFT JOIN {previous_segments} p ON p.subscriber_id = l.subscriber_id AND p.next_period = l.period
