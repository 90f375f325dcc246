SELECT row_id, subscriber_id, msisdn, client_key, service, movement
FROM subscriber_month
WHERE period = 202312 AND msisdn IN (
    SELECT try_cast(substr(detail, 3) AS BIGINT)
    FROM line_event
    WHERE kind = 'app_login' AND strftime(ts, '%Y%m') = '202401'
      AND regexp_full_match(substr(detail, 3), '[0-9]{1,18}')
)
