WITH counted AS (
    SELECT 'number' AS subject, count(DISTINCT port_id) AS times
    FROM port_event
    GROUP BY msisdn
    UNION ALL
    SELECT 'client', count(DISTINCT subscriber_id)
    FROM subscriber_month
    WHERE client_key NOT IN (-1, -2)
      AND client_key IN (SELECT client_key FROM subscriber_month WHERE client_flagged = 1)
    GROUP BY client_key
)
SELECT subject, times, count(*) AS members, 100 * count(*) / sum(count(*)) OVER (PARTITION BY subject) AS pct
FROM counted
GROUP BY subject, times
