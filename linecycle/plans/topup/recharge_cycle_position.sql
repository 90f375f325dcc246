SELECT subscriber_id,
       ts AS last_ts,
       amount AS last_amount,
       round(epoch_us(TIMESTAMP '2024-03-03' - ts) / (5 * 86400e6))::INT AS cycles,
       ts::DATE + if(ts >= TIMESTAMP '2024-03-03' - INTERVAL 120 HOUR, 0, 5 * cycles) AS cycle_start
FROM recharge
JOIN {latest_quality} USING (subscriber_id)
WHERE quality = 0 AND ts <= TIMESTAMP '2024-03-03' AND subscriber_id IN (
    SELECT subscriber_id
    FROM subscriber_month
    WHERE period = 202403 AND service = 'Prepaid' AND state = 'Active' AND movement IN ('ACTIVACION', 'PERMANECE')
)
QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY ts DESC, event_id DESC) = 1
