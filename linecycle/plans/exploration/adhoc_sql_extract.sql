WITH stamps AS (
    SELECT 'subscriber_month' AS table_name, period::VARCHAR AS stamp FROM subscriber_month
    UNION ALL SELECT 'recharge', strftime(ts, '%Y%m%d') FROM recharge
    UNION ALL SELECT 'package_sale', strftime(ts, '%Y%m%d') FROM package_sale
    UNION ALL SELECT 'voice_day', ymd::VARCHAR FROM voice_day
    UNION ALL SELECT 'data_day', ymd::VARCHAR FROM data_day
    UNION ALL SELECT 'bill', strftime(bill_ts, '%Y%m%d') FROM bill
    UNION ALL SELECT 'model_score', pred_ymd::VARCHAR FROM model_score
    UNION ALL SELECT 'port_event', strftime(created, '%Y%m%d') FROM port_event
    UNION ALL SELECT 'line_event', strftime(ts, '%Y%m%d') FROM line_event
    UNION ALL SELECT 'balance_expiry', period::VARCHAR FROM balance_expiry
    UNION ALL SELECT 'dealer', NULL FROM dealer
    UNION ALL SELECT 'offer_catalog', NULL FROM offer_catalog
)
SELECT table_name,
       count(*) AS total,
       count(*) FILTER (stamp LIKE '202403%') AS in_month,
       count(*) FILTER (stamp = '20240320') AS on_day
FROM stamps
GROUP BY table_name
