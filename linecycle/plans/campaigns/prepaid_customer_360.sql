WITH lines AS (
    SELECT *
    FROM subscriber_month
    WHERE service = 'Prepaid' AND period = 202403
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
), seen AS (
    SELECT subscriber_id, strptime(max(ymd)::VARCHAR, '%Y%m%d')::DATE AS last_seen
    FROM (SELECT subscriber_id, ymd FROM voice_day UNION ALL SELECT subscriber_id, ymd FROM data_day)
    WHERE ymd < 20240320
    GROUP BY subscriber_id
), topups AS (
    SELECT subscriber_id,
           count(*) FILTER (ts >= DATE '2024-03-20' - 30) AS recharges_30,
           count(*) FILTER (ts >= DATE '2024-03-20' - 90) AS recharges_90,
           sum(amount) FILTER (ts >= DATE '2024-03-20' - 30) AS amount_30,
           sum(amount) FILTER (ts >= DATE '2024-03-20' - 90) AS amount_90,
           max(ts) AS last_recharge
    FROM recharge
    WHERE ts < DATE '2024-03-20'
    GROUP BY subscriber_id
), sales AS (
    SELECT * FROM package_sale WHERE ts < DATE '2024-03-20'
), purchases AS (
    SELECT subscriber_id,
           count(*) FILTER (ts >= DATE '2024-03-20' - 30) AS packages_30,
           count(*) FILTER (ts >= DATE '2024-03-20' - 90) AS packages_90,
           sum(price) FILTER (ts >= DATE '2024-03-20' - 30) AS spend_30,
           sum(price) FILTER (ts >= DATE '2024-03-20' - 90) AS spend_90
    FROM sales
    GROUP BY subscriber_id
), favourites AS (
    SELECT subscriber_id, left(package, 30) AS favourite_package
    FROM sales
    WHERE ts >= DATE '2024-03-20' - 90 AND package IS NOT NULL
    GROUP BY subscriber_id, package
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, package) = 1
), running AS (
    SELECT subscriber_id, left(package, 30) AS active_package
    FROM sales
    WHERE expires >= DATE '2024-03-20'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY expires DESC, sale_id DESC) = 1
), verdicts AS (
    SELECT subscriber_id, prediction AS quality
    FROM model_score
    WHERE model = 'quality' AND pred_ymd < 20240320
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY pred_ymd DESC, score_id DESC) = 1
)
SELECT subscriber_id,
       msisdn,
       state,
       coalesce(port_origin, 'LINEA_NUEVA') AS origin,
       dealer_name,
       region AS dealer_region,
       (DATE '2024-03-20' - start_date::DATE)::INT AS tenure_days,
       if(movement_type IN ('ACTIVACION NO GROSS', 'PERMANECE NO GROSS'), '0.Activacion', rfm_segment) AS segment,
       coalesce(DATE '2024-03-20' - last_seen, 91)::INT AS idle_days,
       coalesce(recharges_30, 0) AS recharges_30,
       coalesce(recharges_90, 0) AS recharges_90,
       coalesce(amount_30, 0) AS amount_30,
       coalesce(amount_90, 0) AS amount_90,
       coalesce(packages_30, 0) AS packages_30,
       coalesce(packages_90, 0) AS packages_90,
       coalesce(spend_30, 0) AS spend_30,
       coalesce(spend_90, 0) AS spend_90,
       last_recharge,
       favourite_package,
       active_package,
       quality
FROM lines
LEFT JOIN dealer USING (dealer_key)
LEFT JOIN seen USING (subscriber_id)
LEFT JOIN topups USING (subscriber_id)
LEFT JOIN purchases USING (subscriber_id)
LEFT JOIN favourites USING (subscriber_id)
LEFT JOIN running USING (subscriber_id)
LEFT JOIN verdicts USING (subscriber_id)
