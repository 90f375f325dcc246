SELECT row_id,
       subscriber_id,
       if(movement = 'DESCONEXION', 1, 0) AS churn,
       if(movement = 'DESCONEXION', movement_type, '<--->') AS churn_type,
       round(epoch_us(coalesce(end_date, TIMESTAMP '2024-02-29') - start_date) / 86400e6)::INT AS tenure_days,
       topups.*,
       sales.*
FROM subscriber_month s,
LATERAL (
    SELECT count(*) AS recharges, coalesce(sum(amount), 0) AS amount
    FROM recharge r
    WHERE r.subscriber_id = s.subscriber_id AND ts BETWEEN end_date - INTERVAL 30 DAY AND end_date
) topups,
LATERAL (
    SELECT count(*) AS packages, coalesce(sum(price), 0) AS package_amount
    FROM package_sale p
    WHERE p.subscriber_id = s.subscriber_id AND ts BETWEEN end_date - INTERVAL 30 DAY AND end_date
) sales
WHERE service = 'Prepaid' AND period = 202402
