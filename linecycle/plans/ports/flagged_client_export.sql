SELECT row_id, client_key, subscriber_id, msisdn, period, service, movement, movement_type, state,
       start_date, end_date, port_origin, port_destination, revenue, client_region, client_gender,
       name AS plan_name, commercial_type, price AS plan_price,
       dealer_name, channel, subchannel, region, city,
       if(start_date IS NULL, NULL, coalesce(epoch_us(end_date - start_date), 0) / 86400e6) AS tenure_days
FROM subscriber_month
LEFT JOIN offer_catalog ON offer_key = plan_key
LEFT JOIN dealer USING (dealer_key)
WHERE movement IN ('ACTIVACION', 'DESCONEXION')
  AND client_key IN (SELECT client_key FROM subscriber_month WHERE client_flagged = 1 AND client_key NOT IN (-1, -2))
