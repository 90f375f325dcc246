WITH members AS (
    SELECT subscriber_id, period AS cohort, start_date, port_origin, dealer_key
    FROM subscriber_month
    WHERE service = 'Prepaid' AND movement = 'ACTIVACION'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY row_id DESC) = 1
)
SELECT m.subscriber_id, cohort, m.start_date,
       m.start_date::DATE + 8 AS score_day,
       coalesce(m.port_origin, 'LINEA_NUEVA') AS origin,
       channel, subchannel, store, dealer_name,
       lead(state) OVER backwards AS previous_state,
       period AS last_period,
       state AS last_state,
       movement_type AS last_movement,
       end_date
FROM members m
LEFT JOIN dealer USING (dealer_key)
LEFT JOIN subscriber_month s ON s.subscriber_id = m.subscriber_id AND service = 'Prepaid' AND period > cohort
WINDOW backwards AS (PARTITION BY m.subscriber_id, cohort ORDER BY period DESC, row_id DESC)
QUALIFY row_number() OVER backwards = 1
