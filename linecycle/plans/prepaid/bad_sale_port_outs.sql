SELECT row_id, subscriber_id, msisdn, period, dealer_name, channel, city, store,
       port_origin, port_destination, tenure_days
FROM {prepaid_port_outs}
LEFT JOIN dealer USING (dealer_key)
WHERE quality = 1
