SELECT row_id, entry_id, s.subscriber_id, s.msisdn, period, service, topic AS product
FROM subscriber_month s
JOIN dealer USING (dealer_key)
LEFT JOIN line_event e ON e.subscriber_id = s.subscriber_id AND kind = 'device'
WHERE movement = 'ACTIVACION' AND channel IN ('E-Dealers', 'Ventas Online')
