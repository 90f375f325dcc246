-- The rows from which the pop-up audiences for mobile plans are drawn.
SELECT subscriber_id, msisdn, client_key, code
FROM subscriber_month
JOIN offer_catalog ON offer_key = plan_key
WHERE period = 202401 AND movement <> 'DESCONEXION' AND client_key <> -2 AND commercial_type = 'Mobile'
