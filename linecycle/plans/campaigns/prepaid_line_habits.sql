WITH traffic AS (
    SELECT * FROM data_day WHERE ymd BETWEEN 20231221 AND 20240319 AND bytes_total > 0
), callers AS (
    SELECT subscriber_id FROM voice_day WHERE ymd BETWEEN 20231221 AND 20240319 AND calls > 0
), places AS (
    SELECT subscriber_id, department, municipality
    FROM traffic
    WHERE municipality IS NOT NULL
    GROUP BY subscriber_id, department, municipality
    QUALIFY row_number() OVER (PARTITION BY subscriber_id
                               ORDER BY sum(bytes_total) DESC, department NULLS FIRST, municipality) = 1
), hours AS (
    SELECT subscriber_id, hour(ts)::INT AS recharge_hour
    FROM recharge
    WHERE DATE '2024-03-20' - ts::DATE BETWEEN 1 AND 90
    GROUP BY subscriber_id, recharge_hour
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, recharge_hour) = 1
), purchases AS (
    SELECT subscriber_id, channel, count(*) AS sales, coalesce(sum(price), 0) AS spend
    FROM package_sale
    WHERE DATE '2024-03-20' - ts::DATE BETWEEN 1 AND 90 AND channel IS NOT NULL
    GROUP BY ALL
), channels AS (
    SELECT subscriber_id,
           first(channel ORDER BY sales DESC, channel) AS channel_by_purchases,
           first(channel ORDER BY spend DESC, channel) AS channel_by_spend
    FROM purchases
    GROUP BY subscriber_id
)
SELECT *,
       if(subscriber_id IN (SELECT subscriber_id FROM callers),
          if(subscriber_id IN (SELECT subscriber_id FROM traffic), 'both', 'voice'),
          if(subscriber_id IN (SELECT subscriber_id FROM traffic), 'data', 'none')) AS traffic_type
FROM (SELECT DISTINCT subscriber_id FROM subscriber_month WHERE service = 'Prepaid' AND period = 202403)
LEFT JOIN places USING (subscriber_id)
LEFT JOIN hours USING (subscriber_id)
LEFT JOIN channels USING (subscriber_id)
