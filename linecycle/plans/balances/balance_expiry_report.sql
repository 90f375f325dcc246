WITH sellers AS (
    SELECT subscriber_id, dealer_key
    FROM subscriber_month
    WHERE service = 'Prepaid' AND movement = 'ACTIVACION'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY period DESC, row_id DESC) = 1
), expiries AS (
    SELECT *, -pre_balance AS b, CASE WHEN pre_balance < 0 THEN 100 * charge / -pre_balance END AS unspent
    FROM {repaired_expiries}
)
SELECT period,
       dealer_name,
       coalesce(quality, 0) AS quality,
       CASE WHEN abs(b) <= 1000 THEN '0-1000'
            WHEN abs(b) <= 5000 THEN '1000-5000'
            WHEN abs(b) <= 10000 THEN '5000-10000'
            WHEN b IS NOT NULL THEN 'Mayor 10000' END AS category,
       CASE WHEN charge = b THEN '100%'
            WHEN unspent >= 95 AND unspent < 100 THEN '95%-100%'
            WHEN unspent >= 50 AND unspent < 95 THEN '50%-95%'
            WHEN unspent >= 20 AND unspent < 50 THEN '20%-50%'
            WHEN unspent >= 1 AND unspent < 20 THEN '1%-20%'
            WHEN charge = 0 THEN '0%' END AS remaining,
       count(*) AS expiries,
       coalesce(sum(charge), 0) AS expired,
       coalesce(sum(b - charge), 0) AS consumed
FROM expiries
LEFT JOIN {latest_quality} USING (subscriber_id)
LEFT JOIN sellers USING (subscriber_id)
LEFT JOIN dealer USING (dealer_key)
GROUP BY ALL
