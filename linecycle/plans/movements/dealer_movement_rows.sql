SELECT row_id, subscriber_id, msisdn, movement, movement_type, state, dealer_key, dealer_name, channel, region, city
FROM subscriber_month
LEFT JOIN dealer USING (dealer_key)
WHERE service = 'Prepaid' AND period = 202402
