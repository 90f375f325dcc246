WITH bought AS (
    SELECT * FROM package_sale WHERE ts < DATE '2024-03-20'
), movements AS (
    SELECT subscriber_id, arg_max(movement_type, row_id) AS movement_type
    FROM subscriber_month
    WHERE service = 'Prepaid' AND period = 202403
    GROUP BY subscriber_id
), most_bought AS (
    SELECT subscriber_id,
           left(first(package ORDER BY in_30 DESC, package) FILTER (in_30 > 0), 30) AS favourite_package_30,
           max(in_30) AS most_30,
           max(in_90) AS most_90
    FROM (SELECT subscriber_id, package,
                 count(*) FILTER (ts >= DATE '2024-03-20' - 30) AS in_30,
                 count(*) FILTER (ts >= DATE '2024-03-20' - 90) AS in_90
          FROM bought WHERE package IS NOT NULL GROUP BY subscriber_id, package)
    GROUP BY subscriber_id
), still_valid AS (
    SELECT subscriber_id, strftime(ts, '%Y%m%d')::INT AS active_from, strftime(expires, '%Y%m%d')::INT AS active_until
    FROM bought
    WHERE expires >= DATE '2024-03-20'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY expires DESC, sale_id DESC) = 1
), last_bought AS (
    SELECT subscriber_id, left(package, 30) AS last_package
    FROM bought
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY ts DESC, sale_id DESC) = 1
), main_channels AS (
    SELECT subscriber_id,
           first(channel ORDER BY spend DESC, channel) AS spend_channel,
           max(spend) AS most_spend,
           first(channel ORDER BY sales DESC, channel) AS count_channel,
           max(sales) AS most_sales
    FROM (SELECT subscriber_id, channel, count(*) AS sales, coalesce(sum(price), 0) AS spend
          FROM bought WHERE ts >= DATE '2024-03-20' - 90 AND channel IS NOT NULL GROUP BY subscriber_id, channel)
    GROUP BY subscriber_id
), usual_hours AS (
    SELECT subscriber_id, hour(ts)::INT AS recharge_hour
    FROM recharge
    WHERE DATE '2024-03-20' - ts::DATE BETWEEN 1 AND 90
    GROUP BY subscriber_id, recharge_hour
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, recharge_hour) = 1
), main_places AS (
    SELECT subscriber_id, department, municipality
    FROM data_day
    WHERE ymd BETWEEN 20231221 AND 20240319 AND department IS NOT NULL AND municipality IS NOT NULL
    GROUP BY subscriber_id, department, municipality
    QUALIFY row_number() OVER (PARTITION BY subscriber_id
                               ORDER BY coalesce(sum(bytes_total), 0) DESC, department, municipality) = 1
), callers AS (
    SELECT DISTINCT subscriber_id, true AS talks FROM voice_day WHERE ymd BETWEEN 20240219 AND 20240319
), surfers AS (
    SELECT DISTINCT subscriber_id, true AS surfs FROM data_day WHERE ymd BETWEEN 20240219 AND 20240319
)
SELECT wide.*, movement_type, user_type, last_package, favourite_package_30,
       coalesce(most_30, 0) AS favourite_count_30,
       coalesce(most_90, 0) AS favourite_count_90,
       active_from, active_until,
       spend_channel, coalesce(most_spend, 0) AS channel_spend,
       count_channel, coalesce(most_sales, 0) AS channel_sales,
       recharge_hour, department, municipality,
       CASE WHEN talks AND surfs THEN 'both' WHEN talks THEN 'voice' WHEN surfs THEN 'data' ELSE 'none' END
           AS traffic_kind
FROM {prepaid_customer_360} AS wide
JOIN movements USING (subscriber_id)
LEFT JOIN {fake_user_types} USING (subscriber_id)
LEFT JOIN most_bought USING (subscriber_id)
LEFT JOIN still_valid USING (subscriber_id)
LEFT JOIN last_bought USING (subscriber_id)
LEFT JOIN main_channels USING (subscriber_id)
LEFT JOIN usual_hours USING (subscriber_id)
LEFT JOIN main_places USING (subscriber_id)
LEFT JOIN callers USING (subscriber_id)
LEFT JOIN surfers USING (subscriber_id)
