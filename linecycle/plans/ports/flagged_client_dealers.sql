WITH counted AS (
    SELECT region, dealer_name,
           count(*) AS activations,
           count(*) FILTER (client_key IN (SELECT client_key FROM subscriber_month WHERE client_flagged = 1)
                            AND client_key NOT IN (-1, -2)) AS to_flagged
    FROM subscriber_month
    LEFT JOIN dealer USING (dealer_key)
    WHERE movement = 'ACTIVACION'
    GROUP BY region, dealer_name
)
SELECT *,
       100 * to_flagged / activations AS flagged_pct,
       if(to_flagged = 0, 0, 100 * to_flagged / sum(to_flagged) OVER (PARTITION BY region)) AS pct_of_region
FROM counted
