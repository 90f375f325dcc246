WITH prepaid AS (
    SELECT * FROM subscriber_month WHERE service = 'Prepaid'
), lines AS (
    SELECT subscriber_id, movement_type, port_origin, start_date
    FROM prepaid
    WHERE period = 202401 AND movement_type IN ('PERMANECE', 'CHURN PORTACION') AND state IN ('Active', 'Termination')
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
), verdicts AS (
    SELECT subscriber_id, prediction, probability, dealer_key
    FROM model_score
    WHERE model = 'quality' AND probability <= 100
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY pred_ymd DESC, score_id DESC) = 1
), companies AS (
    SELECT dealer_name,
           round(100 * count(*) FILTER (movement = 'DESCONEXION')
                 / nullif(count(*) FILTER (movement = 'ACTIVACION'), 0))::INT AS dealer_churn_ratio
    FROM prepaid
    JOIN dealer USING (dealer_key)
    WHERE period <= 202312
    GROUP BY dealer_name
), entries AS (
    SELECT subscriber_id, movement_type AS entry_type
    FROM prepaid
    WHERE period <= 202401 AND movement_type IN ('GROSS ADDS MIGRACION', 'GROSS ADDS NUEVA')
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY period DESC, row_id DESC) = 1
)
SELECT subscriber_id,
       if(movement_type = 'CHURN PORTACION', 1, 0) AS label,
       if(port_origin IS NULL, 1, 0) AS new_line,
       round(epoch_us(TIMESTAMP '2024-01-31' - start_date) / 86400e6)::INT AS tenure_days,
       coalesce(prediction, 0) AS bad_quality,
       coalesce(probability, 0) AS bad_probability,
       dealer_churn_ratio,
       if(entry_type = 'GROSS ADDS MIGRACION', 1, 0) AS from_postpaid
FROM lines
LEFT JOIN verdicts USING (subscriber_id)
LEFT JOIN dealer USING (dealer_key)
LEFT JOIN companies USING (dealer_name)
LEFT JOIN entries USING (subscriber_id)
