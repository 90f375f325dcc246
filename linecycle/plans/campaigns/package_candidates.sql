-- The active prepaid lines that package campaigns may address.
SELECT subscriber_id, msisdn
FROM subscriber_month
WHERE period = 202402 AND service = 'Prepaid' AND state = 'Active' AND movement IN ('ACTIVACION', 'PERMANECE')
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
