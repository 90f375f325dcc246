SELECT period,
       dealer_name,
       count(*) AS total,
       count(*) FILTER (movement_type = 'PERMANECE') AS stay,
       count(*) FILTER (movement_type = 'GROSS ADDS NUEVA') AS gross_new,
       count(*) FILTER (movement_type = 'GROSS ADDS PORTACION') AS gross_port,
       count(*) FILTER (movement_type = 'GROSS ADDS MIGRACION') AS gross_migration,
       gross_new + gross_port + gross_migration AS gross,
       count(*) FILTER (movement_type = 'CHURN PORTACION') AS churn_port,
       count(*) FILTER (movement_type = 'CHURN MIGRACION') AS churn_migration,
       count(*) FILTER (movement_type = 'CHURN INACTIVIDAD') AS churn_inactivity,
       count(*) FILTER (movement_type = 'CHURN VOLUNTARIO') AS churn_voluntary,
       count(*) FILTER (movement_type = 'CHURN FRAUDE') AS churn_fraud,
       churn_port + churn_migration + churn_inactivity + churn_voluntary + churn_fraud AS churn,
       100 * churn / total AS churn_pct,
       100 * churn_port / total AS port_pct,
       100 * churn_inactivity / total AS inactivity_pct
FROM subscriber_month
JOIN dealer USING (dealer_key)
WHERE service = 'Prepaid' AND dealer_name IS NOT NULL
GROUP BY period, dealer_name
