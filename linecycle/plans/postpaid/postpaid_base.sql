WITH postpaid AS (
    SELECT * FROM subscriber_month WHERE service = 'Postpaid'
), alive AS (
    SELECT *
    FROM postpaid
    WHERE period = 202402 AND movement <> 'DESCONEXION' AND (end_date IS NULL OR end_date::DATE >= '2024-02-29')
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY start_date DESC NULLS LAST, row_id DESC) = 1
), exits AS (
    SELECT *
    FROM postpaid
    WHERE period = 202403 AND state = 'Termination' AND movement_type LIKE '%CHURN%'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY start_date DESC NULLS LAST, row_id DESC) = 1
)
SELECT a.subscriber_id, a.row_id, a.msisdn,
       coalesce(a.client_flagged, 0) AS flagged,
       (DATE '2024-02-29' - a.start_date::DATE)::INT AS tenure_days,
       coalesce(price, 0) AS plan_price,
       coalesce((SELECT arg_max(p.movement_type, p.row_id)
                 FROM postpaid p
                 WHERE p.subscriber_id = a.subscriber_id AND p.movement = 'ACTIVACION' AND p.period <= 202402
                   AND (p.start_date = a.start_date OR p.msisdn = a.msisdn)), 'GROSS ADDS MIGRACION') AS activation,
       coalesce(x.movement_type, 'PERMANECE') AS churn_type,
       if(x.row_id IS NOT NULL, 1, 0) AS churn,
       if(x.movement_type = 'CHURN PORTACION', 1, 0) AS port_churn,
       if(x.end_date::DATE <= '2024-03-15', 1, 0) AS churn_15d
FROM alive a
LEFT JOIN offer_catalog ON offer_key = a.plan_key
LEFT JOIN exits x ON x.subscriber_id = a.subscriber_id
