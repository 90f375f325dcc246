SELECT dealer_name,
       count(*) FILTER (movement = 'ACTIVACION') AS gross,
       count(*) FILTER (movement = 'DESCONEXION') AS churn,
       count(*) FILTER (movement_type = 'CHURN PORTACION') AS churn_port,
       count(*) FILTER (movement_type = 'CHURN INACTIVIDAD') AS churn_inactivity,
       count(*) FILTER (period = 202403 AND movement_type = 'PERMANECE') AS stay_now,
       count(*) FILTER (period = 202403 AND movement = 'ACTIVACION') AS gross_now,
       count(*) FILTER (period = 202403 AND movement = 'DESCONEXION') AS churn_now,
       if(gross = 0, 0, 100 * churn / gross) AS churn_pct,
       if(gross = 0, 0, 100 * churn_port / gross) AS port_pct,
       if(gross = 0, 0, 100 * churn_inactivity / gross) AS inactivity_pct
FROM subscriber_month
LEFT JOIN dealer USING (dealer_key)
WHERE service = 'Prepaid'
GROUP BY dealer_name
