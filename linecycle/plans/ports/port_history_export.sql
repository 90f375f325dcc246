WITH names (short_name, full_name) AS (
    VALUES ('ALFA', 'RED ALFA'), ('BETA', 'BETA MOVIL'), ('GAMA', 'GAMA S.A.'), ('DELTA', 'DELTA'),
           ('SIGMA', 'SIGMA LTDA'), ('OWN', 'OWN'), (NULL, 'NULO')
)
SELECT 'internal' AS source, row_id AS source_id, msisdn, start_date AS created, 'OWN' AS holder, full_name AS donor
FROM subscriber_month
LEFT JOIN names ON short_name IS NOT DISTINCT FROM port_origin
WHERE movement_type = 'GROSS ADDS PORTACION'
UNION ALL
SELECT 'internal', row_id, msisdn, end_date, full_name, 'OWN'
FROM subscriber_month
LEFT JOIN names ON short_name IS NOT DISTINCT FROM port_destination
WHERE movement_type = 'CHURN PORTACION'
UNION ALL
SELECT DISTINCT 'external', port_id, msisdn, created, holder, donor
FROM port_event
WHERE created >= DATE '2022-01-01' AND holder IS DISTINCT FROM 'OWN' AND donor IS DISTINCT FROM 'OWN'
