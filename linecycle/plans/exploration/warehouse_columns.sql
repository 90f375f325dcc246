SELECT table_name, column_name, ordinal_position::INT AS position
FROM information_schema.columns
WHERE table_name IN ('subscriber_month', 'recharge', 'package_sale', 'voice_day', 'data_day', 'bill', 'model_score',
                     'port_event', 'line_event', 'balance_expiry', 'dealer', 'offer_catalog')
