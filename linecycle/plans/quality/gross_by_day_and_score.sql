SELECT period, start_date::DATE AS start_day, name AS plan_name, quality, count(*) AS activations
FROM subscriber_month
LEFT JOIN offer_catalog ON offer_key = plan_key
LEFT JOIN {latest_quality} USING (subscriber_id)
WHERE service = 'Prepaid' AND movement = 'ACTIVACION'
GROUP BY ALL
