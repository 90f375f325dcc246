WITH flagged AS (
    SELECT client_key, max(if(msisdn IN {rider_numbers}, 1, 0)) AS confirmed
    FROM subscriber_month
    WHERE client_key NOT IN (-1, -2)
    GROUP BY client_key
    HAVING bool_or(client_flagged = 1)
)
SELECT confirmed, service, movement, region,
       count(*) AS total,
       count(DISTINCT client_key) AS client_count,
       avg(coalesce(epoch_us(end_date - start_date), 0) / 86400e6) FILTER (start_date IS NOT NULL) AS mean_tenure_days
FROM subscriber_month
JOIN flagged USING (client_key)
LEFT JOIN dealer USING (dealer_key)
WHERE movement IN ('ACTIVACION', 'DESCONEXION')
GROUP BY ALL
