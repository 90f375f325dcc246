WITH members AS (
    SELECT DISTINCT subscriber_id, period AS cohort, movement_type AS entry_type
    FROM subscriber_month
    WHERE service = 'Prepaid'
      AND movement_type IN ('GROSS ADDS NUEVA', 'GROSS ADDS PORTACION', 'GROSS ADDS MIGRACION')
)
SELECT cohort,
       entry_type,
       12 * (period // 100 - cohort // 100) + period % 100 - cohort % 100 AS month_offset,
       movement_type,
       state,
       count(*) AS total
FROM members
JOIN subscriber_month USING (subscriber_id)
WHERE service = 'Prepaid' AND month_offset BETWEEN 0 AND 4
GROUP BY ALL
