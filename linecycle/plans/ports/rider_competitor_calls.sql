WITH lines AS (
    SELECT subscriber_id
    FROM subscriber_month
    WHERE service = 'Postpaid' AND period = 202402 AND movement IN ('ACTIVACION', 'PERMANECE')
    INTERSECT
    SELECT subscriber_id FROM subscriber_month WHERE service = 'Postpaid' AND msisdn IN {rider_numbers}
), pitches AS (
    SELECT subscriber_id, count(*) AS calls, (sum(seconds) + 30) // 60 AS minutes
    FROM line_event
    WHERE kind = 'rival_call' AND ts::DATE BETWEEN '2024-02-15' AND '2024-03-31' AND seconds >= 120 AND topic <> 'OWN'
    GROUP BY subscriber_id
), bills AS (
    SELECT subscriber_id, sum(debt) AS debt, sum(-paid) AS payments FROM bill GROUP BY subscriber_id
)
SELECT subscriber_id,
       coalesce(calls, 0) AS rival_calls,
       coalesce(minutes, 0)::BIGINT AS rival_minutes,
       coalesce(debt, 0) AS billed,
       coalesce(payments, 0) AS paid
FROM lines
LEFT JOIN pitches USING (subscriber_id)
LEFT JOIN bills USING (subscriber_id)
