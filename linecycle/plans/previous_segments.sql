-- For a line and month, the segment that the line had in prepaid in the month before.
SELECT subscriber_id,
       strftime(make_date(period // 100, period % 100, 1) + INTERVAL 1 MONTH, '%Y%m')::INT AS next_period,
       rfm_segment
FROM subscriber_month
WHERE service = 'Prepaid'
QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY row_id DESC) = 1
