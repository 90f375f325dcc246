WITH mobile AS {mobile_rows},
recipients AS (
    SELECT DISTINCT msisdn, client_key
    FROM mobile m
    WHERE code BETWEEN 7001 AND 7018 AND msisdn IS NOT NULL
      AND client_key IN (SELECT client_key FROM mobile GROUP BY client_key HAVING count(DISTINCT subscriber_id) <= 4)
      AND NOT EXISTS (FROM line_event WHERE kind IN ('protected', 'second_line') AND subscriber_id = m.subscriber_id)
      AND NOT EXISTS (FROM line_event WHERE kind = 'second_line' AND other_id = m.subscriber_id)
)
SELECT 15 AS campaign, *, ((row_number() OVER (ORDER BY msisdn, client_key) - 1) // 90000 + 1)::INT AS batch
FROM recipients
