WITH managed AS (
    SELECT DISTINCT subscriber_id
    FROM line_event
    WHERE kind = 'retention' AND subscriber_id IS NOT NULL AND strftime(ts, '%Y%m') = '202312'
), standing AS (
    SELECT subscriber_id, period, msisdn, state, movement_type, port_destination
    FROM subscriber_month
    WHERE service = 'Postpaid' AND period >= 202312
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY period DESC, row_id DESC) = 1
), kept AS (
    SELECT *
    FROM managed
    LEFT JOIN standing USING (subscriber_id)
    QUALIFY msisdn IS NULL OR subscriber_id = min(subscriber_id) OVER (PARTITION BY msisdn)
), discounts AS (
    SELECT msisdn, topic AS discount
    FROM line_event
    WHERE kind = 'discount' AND ts >= DATE '2023-12-01'
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY ts, entry_id) = 1
)
SELECT kept.*, discount, count(*) OVER (PARTITION BY state) AS lines_in_state
FROM kept
LEFT JOIN discounts USING (msisdn)
