-- Every prepaid port-out row with its tenure and its line's quality, which is null if it was never scored.
SELECT *, round(epoch_us(end_date - start_date) / 86400e6)::INT AS tenure_days
FROM subscriber_month
LEFT JOIN {latest_quality} USING (subscriber_id)
WHERE service = 'Prepaid' AND movement_type = 'CHURN PORTACION'
