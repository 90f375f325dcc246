WITH recipients AS (
    SELECT DISTINCT msisdn, client_key
    FROM subscriber_month
    WHERE service = 'Prepaid' AND period = 202312 AND movement = 'PERMANECE' AND client_key NOT IN (-1, -2)
      AND msisdn IN (SELECT msisdn FROM line_event WHERE kind = 'lead' AND topic = 'MIGRAS')
)
SELECT 16 AS campaign, *, 'G' || least(4, (row_number() OVER (ORDER BY msisdn, client_key) - 1) // 90000 + 1) AS batch
FROM recipients
