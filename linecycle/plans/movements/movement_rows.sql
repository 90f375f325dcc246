SELECT row_id, subscriber_id, period, movement, movement_type, port_origin, port_destination,
       dealer_key, dealer_name, region
FROM subscriber_month
LEFT JOIN dealer USING (dealer_key)
WHERE service = 'Prepaid'
