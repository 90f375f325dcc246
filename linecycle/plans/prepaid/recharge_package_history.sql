WITH spans (span, first_day) AS (
    VALUES ('all', DATE '0001-01-01'), ('3m', DATE '2023-11-01'), ('1m', DATE '2024-01-01')
), wanted AS (
    SELECT DISTINCT subscriber_id, unnest(['all', '3m', '1m']) AS span
    FROM subscriber_month
    WHERE service = 'Prepaid' AND period = 202401 AND movement_type IN ('PERMANECE', 'CHURN PORTACION')
), topups AS (
    SELECT subscriber_id, span,
           count(*) AS recharges,
           sum(amount) AS amount,
           sum(amount) / count(*) AS mean_amount,
           first(amount ORDER BY ts, event_id) AS first_amount
    FROM recharge
    JOIN spans ON ts::DATE BETWEEN first_day AND DATE '2024-01-31'
    WHERE service = 'Prepaid'
    GROUP BY subscriber_id, span
), sales AS (
    SELECT subscriber_id, span,
           if(sum(price) > 0, 1, 0) AS bought_package,
           if(sum(price) <> 0, count(price), 0) AS packages,
           sum(price) AS package_amount,
           sum(price) / count(*) AS mean_package
    FROM package_sale
    JOIN spans ON ts::DATE BETWEEN first_day AND DATE '2024-01-31'
    WHERE service = 'Prepaid'
    GROUP BY subscriber_id, span
), joined AS (
    FROM wanted LEFT JOIN topups USING (subscriber_id, span) LEFT JOIN sales USING (subscriber_id, span)
)
SELECT subscriber_id, span, coalesce(COLUMNS(* EXCLUDE (subscriber_id, span)), 0) FROM joined
