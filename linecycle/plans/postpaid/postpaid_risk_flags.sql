WITH lines AS (
    SELECT subscriber_id AS line, revenue
    FROM subscriber_month
    WHERE service = 'Postpaid' AND period = 202402
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
), last_bills AS (
    SELECT subscriber_id AS line, debt - long_distance AS charged
    FROM bill
    WHERE strftime(bill_ts, '%Y%m') = '202402'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY bill_ts DESC, bill_id DESC) = 1
), checks AS (
    SELECT subscriber_id AS line,
           CASE WHEN topic = '01 Riesgo Bajo' THEN 'BAJO'
                WHEN topic = '02 Riesgo Medio' THEN 'MEDIO'
                WHEN topic = '03 Riesgo Medio-Alto' THEN 'MEDIO-ALTO'
                WHEN topic = 'Sin Buro' THEN 'SIN RIESGO'
                WHEN contains(topic, 'Riesgo Alto') THEN 'ALTO'
                ELSE 'NA' END AS credit_risk
    FROM line_event
    WHERE kind = 'bureau'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY ts DESC, entry_id DESC) = 1
)
SELECT line AS subscriber_id,
       EXISTS (FROM model_score
               WHERE subscriber_id = line AND model = 'gross_churn' AND period = 202402 AND probability > 85
       )::INT AS high_risk,
       EXISTS (FROM line_event
               WHERE subscriber_id = line AND kind = 'device' AND strftime(ts, '%Y%m') BETWEEN '202308' AND '202402'
       )::INT AS bought_device,
       if(line IN (SELECT unnest([subscriber_id, other_id]) FROM line_event WHERE kind = 'second_line'), 1, 0)
           AS second_line,
       if(revenue > charged, 1, 0) AS discounted,
       credit_risk
FROM lines
LEFT JOIN last_bills USING (line)
LEFT JOIN checks USING (line)
