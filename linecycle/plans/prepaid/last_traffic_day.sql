SELECT subscriber_id,
       strftime(start_date, '%Y%m')::INT AS start_period,
       (SELECT max(ymd) FROM data_day d
        WHERE d.subscriber_id = s.subscriber_id AND ymd BETWEEN 20240101 AND 20240331) AS last_data,
       (SELECT max(ymd) FROM voice_day v
        WHERE v.subscriber_id = s.subscriber_id AND ymd BETWEEN 20240101 AND 20240331) AS last_voice,
       (SELECT max(ymd) FROM (FROM data_day UNION ALL BY NAME FROM voice_day) t
        WHERE t.subscriber_id = s.subscriber_id AND ymd BETWEEN 20240101 AND 20240331) AS last_traffic
FROM subscriber_month s
WHERE service = 'Prepaid' AND period = 202403 AND movement IN ('ACTIVACION', 'PERMANECE')
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
