-- The nine features and the label of every line that ends a cycle. The enclosing statement defines run_days (d).
WITH eligible AS (
    SELECT subscriber_id, d, max(if(movement = 'ACTIVACION', 1, 0)) AS is_new
    FROM subscriber_month
    JOIN run_days ON period = strftime(d, '%Y%m')::INT
    JOIN {latest_quality} USING (subscriber_id)
    WHERE service = 'Prepaid' AND state = 'Active' AND movement IN ('ACTIVACION', 'PERMANECE') AND quality = 0
    GROUP BY ALL
), base AS (
    SELECT subscriber_id, d, is_new, amount AS last_amount, d - ts::DATE AS age
    FROM eligible
    JOIN recharge USING (subscriber_id)
    WHERE ts::DATE <= d
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, d ORDER BY ts DESC, event_id DESC) = 1
        AND age IN (5, 10, 15, 20, 25, 30, 35)
), talking AS (
    SELECT subscriber_id, d, sum(calls) AS calls, sum(duration) AS minutes, count(DISTINCT ymd) AS call_days
    FROM base
    JOIN voice_day USING (subscriber_id)
    WHERE service = 'Prepaid' AND direction = 'SALIENTE' AND d - strptime(ymd::VARCHAR, '%Y%m%d')::DATE BETWEEN 1 AND 5
    GROUP BY ALL
), surfing AS (
    SELECT subscriber_id, d, round(sum(bytes_total) / 1048576) AS mb, count(DISTINCT ymd) AS data_days
    FROM base
    JOIN data_day USING (subscriber_id)
    WHERE service = 'Prepaid' AND d - strptime(ymd::VARCHAR, '%Y%m%d')::DATE BETWEEN 1 AND 5
    GROUP BY ALL
), packages AS (
    SELECT subscriber_id, d, ts + to_days(coalesce(duration, 3)) AS expiry
    FROM base
    JOIN package_sale USING (subscriber_id)
    JOIN offer_catalog ON offer_key = package_key
    WHERE service = 'Prepaid' AND ts::DATE <= d - 5
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, d ORDER BY ts DESC, sale_id DESC) = 1
)
SELECT subscriber_id,
       strftime(d, '%Y%m%d')::INT AS pred_ymd,
       coalesce(last_amount, 0) AS last_amount,
       is_new,
       (age // 5 - 1)::INT AS cycles,
       coalesce(calls, 0)::BIGINT AS calls,
       coalesce(minutes, 0) AS call_duration,
       coalesce(call_days, 0)::INT AS call_days,
       coalesce(mb, 0)::BIGINT AS mb,
       coalesce(data_days, 0)::INT AS data_days,
       coalesce(round(epoch_us(d::TIMESTAMP - expiry) / 86400e6), 0)::INT AS days_expired,
       EXISTS (FROM recharge r WHERE r.subscriber_id = base.subscriber_id AND ts::DATE - base.d BETWEEN 1 AND 5
       )::INT AS label
FROM base
LEFT JOIN talking USING (subscriber_id, d)
LEFT JOIN surfing USING (subscriber_id, d)
LEFT JOIN packages USING (subscriber_id, d)
