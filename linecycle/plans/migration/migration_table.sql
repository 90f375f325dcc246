WITH spending AS (
    SELECT row_id,
           coalesce(sum(amount) FILTER (end_date::DATE - ts::DATE BETWEEN 0 AND 29), 0) AS amount_30,
           coalesce(sum(amount) FILTER (end_date::DATE - ts::DATE BETWEEN 30 AND 59), 0) AS amount_60,
           coalesce(sum(amount) FILTER (end_date::DATE - ts::DATE BETWEEN 60 AND 89), 0) AS amount_90,
           round_even((amount_30 + amount_60 + amount_90) / 3, 0) AS mean_amount
    FROM {migration_departures}
    LEFT JOIN recharge USING (subscriber_id)
    GROUP BY row_id
), last_bills AS (
    SELECT subscriber_id, state AS bill_state, pay_ts
    FROM bill
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY pay_ts DESC NULLS FIRST, bill_id DESC) = 1
)
SELECT m.row_id, m.subscriber_id, m.period, m.rfm_segment, tenure_days,
       coalesce(quality, 0) AS quality,
       amount_30, amount_60, amount_90, mean_amount,
       CASE WHEN mean_amount < 5000 THEN '1. 0-5K'
            WHEN mean_amount < 10000 THEN '2. 5k-10k'
            WHEN mean_amount < 15000 THEN '3. 10k-15k'
            WHEN mean_amount < 20000 THEN '4. 15k-20k'
            ELSE '5. >20k' END AS band,
       o.name AS plan_name, o.price AS plan_price, channel, dealer_name, bill_state, pay_ts
FROM {migration_departures} m
JOIN spending USING (row_id)
LEFT JOIN {latest_quality} q ON q.subscriber_id = m.subscriber_id
LEFT JOIN {migration_arrivals} a ON a.subscriber_id = m.subscriber_id AND a.period = m.period
LEFT JOIN offer_catalog o ON o.offer_key = a.plan_key
LEFT JOIN dealer d ON d.dealer_key = a.dealer_key
LEFT JOIN last_bills b ON b.subscriber_id = a.subscriber_id
