SELECT *
FROM {package_candidates}
WHERE subscriber_id IN (
    SELECT subscriber_id
    FROM package_sale
    WHERE service = 'Prepaid'
      AND ts BETWEEN TIMESTAMP '2024-03-20' - INTERVAL 90 DAY AND TIMESTAMP '2024-03-20'
      AND expires > ts + INTERVAL 72 HOUR
      AND package ILIKE '%mixto%'
)
