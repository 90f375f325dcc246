WITH recipients AS (
    SELECT DISTINCT msisdn, client_key
    FROM {mobile_rows}
    WHERE msisdn IN (SELECT msisdn FROM line_event WHERE kind = 'lead' AND topic = 'UPSELLING')
)
SELECT 17 AS campaign, *, ((row_number() OVER (ORDER BY msisdn, client_key) - 1) // 90000 + 1)::INT AS batch
FROM recipients
