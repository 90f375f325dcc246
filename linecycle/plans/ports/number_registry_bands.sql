WITH entries AS (
    SELECT msisdn, topic AS operator, DATE '2024-04-01' - ts::DATE AS entry_days
    FROM line_event
    WHERE kind = 'registry' AND msisdn IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY ts DESC, entry_id DESC) = 1
), moves AS (
    SELECT msisdn, created
    FROM (SELECT DISTINCT * FROM port_event WHERE holder IS DISTINCT FROM 'OWN' AND donor IS DISTINCT FROM 'OWN')
    UNION ALL SELECT msisdn, start_date FROM subscriber_month WHERE movement_type = 'GROSS ADDS PORTACION'
    UNION ALL SELECT msisdn, end_date FROM subscriber_month WHERE movement_type = 'CHURN PORTACION'
), careers AS (
    SELECT msisdn, count(*) AS ports, DATE '2024-04-01' - max(created)::DATE AS port_days FROM moves GROUP BY msisdn
)
SELECT operator,
       CASE WHEN entry_days < 30 THEN '<1' WHEN entry_days < 90 THEN '1-3' WHEN entry_days < 180 THEN '3-6'
            ELSE '>=6' END AS entry_band,
       CASE WHEN ports IS NULL THEN '0' WHEN ports = 1 THEN '1' WHEN ports <= 3 THEN '2-3' ELSE '>3' END AS ports_band,
       CASE WHEN port_days < 30 THEN '<1' WHEN port_days < 90 THEN '1-3' WHEN port_days < 180 THEN '3-6'
            WHEN port_days < 360 THEN '6-12' WHEN port_days >= 360 THEN '>=12' END AS last_port_band,
       count(*) AS numbers
FROM entries
LEFT JOIN careers USING (msisdn)
GROUP BY ALL
