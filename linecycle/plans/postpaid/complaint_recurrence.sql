WITH counted AS (
    SELECT subscriber_id,
           count(*) FILTER (ts >= DATE '2024-01-30' AND detail <> 'PORTABILIDAD') AS complaints,
           count(*) FILTER (ts >= DATE '2024-01-30' AND detail = 'LLAMADA TRANSFERIDA A OTRA ÁREA') AS transfers,
           count(topic) FILTER (topic IN ('QUEJA', 'PETICIÓN', 'CONSULTAS')) AS tickets,
           count(DISTINCT topic) FILTER (topic IN ('QUEJA', 'PETICIÓN', 'CONSULTAS')) AS topics
    FROM line_event
    WHERE kind = 'ticket' AND subscriber_id IS NOT NULL AND ts::DATE BETWEEN '2023-12-01' AND '2024-02-28'
    GROUP BY subscriber_id
)
SELECT subscriber_id, complaints, transfers,
       CASE WHEN tickets > topics THEN 'REINCIDENTE'
            WHEN tickets > 1 THEN 'RECURRENTE'
            WHEN tickets = 1 THEN 'PQRS_UNICO' END AS recurrence
FROM counted
