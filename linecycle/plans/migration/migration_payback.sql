WITH migrants AS (
    SELECT *
    FROM {migration_departures}
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY row_id DESC) = 1
), spending AS (
    SELECT row_id, sum(amount) AS spend
    FROM migrants
    JOIN recharge r USING (subscriber_id)
    WHERE r.service = 'Prepaid' AND date_diff('month', ts, month_start) BETWEEN 0 AND 2
    GROUP BY row_id
), payments AS (
    SELECT row_id, count(*) AS settled, sum(paid) AS paid
    FROM migrants
    JOIN bill USING (subscriber_id)
    WHERE balance = 0 AND date_diff('month', month_start, pay_ts) BETWEEN 0 AND 4
    GROUP BY row_id
)
SELECT period AS cohort,
       p.rfm_segment,
       count(*) AS lines,
       round(avg(tenure_days)) AS mean_tenure_days,
       coalesce(sum(spend), 0) AS prepaid_amount,
       count(*) FILTER (coalesce(spend, 0) = 0) AS without_spend,
       coalesce(sum(settled), 0)::BIGINT AS settled_bills,
       coalesce(sum(-paid), 0) AS postpaid_paid
FROM migrants m
LEFT JOIN spending USING (row_id)
LEFT JOIN payments USING (row_id)
LEFT JOIN {previous_segments} p ON p.subscriber_id = m.subscriber_id AND p.next_period = m.period
GROUP BY ALL
