WITH migrants AS (
    SELECT subscriber_id, period, start_date, revenue
    FROM {migration_arrivals}
    SEMI JOIN {migration_departures} USING (subscriber_id, period)
), spending AS (
    SELECT subscriber_id, period, revenue, coalesce(sum(amount), 0) AS spend
    FROM migrants
    JOIN recharge USING (subscriber_id)
    WHERE service = 'Prepaid' AND ts BETWEEN start_date - INTERVAL 30 DAY AND start_date
    GROUP BY ALL
), first_bills AS (
    SELECT subscriber_id, period, paid, balance
    FROM migrants
    JOIN bill USING (subscriber_id)
    WHERE bill_no = 1 AND bill_ts >= start_date
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY bill_ts, bill_id) = 1
)
SELECT period,
       CASE WHEN spend < 5000 THEN '0-5K'
            WHEN spend < 10000 THEN '5K-10K'
            WHEN spend < 15000 THEN '10K-15K'
            WHEN spend < 20000 THEN '15K-20K'
            ELSE '>=20K' END AS band,
       count(*) AS lines,
       sum(spend) AS prepaid_total,
       prepaid_total / lines AS prepaid_mean,
       coalesce(sum(revenue), 0) AS revenue_total,
       coalesce(sum(-paid), 0) AS first_paid,
       prepaid_total - first_paid AS difference,
       count(*) FILTER (balance = 0) AS payers,
       (200 * payers + lines) // (2 * lines) / 100 AS payer_share
FROM spending
LEFT JOIN first_bills USING (subscriber_id, period)
GROUP BY period, band
