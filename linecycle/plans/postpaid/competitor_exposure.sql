-- Minutes are worked out in whole hundredths, so that halves round up exactly.
WITH recent AS (
    SELECT * FROM line_event WHERE ts::DATE BETWEEN '2024-01-30' AND '2024-02-28'
), pitches AS (
    SELECT subscriber_id,
           count(*) AS calls,
           sum((100 * seconds::BIGINT + 30) // 60) / 100 AS minutes,
           (100 * sum(seconds) + 30 * count(*)) // (60 * count(*)) / 100 AS mean_minutes
    FROM recent
    WHERE kind = 'rival_call' AND seconds >= 120 AND topic <> 'OWN'
    GROUP BY subscriber_id
), messages AS (
    SELECT msisdn, count(*) AS received, count(*) FILTER (topic = 'OFERTA') AS offers
    FROM line_event
    WHERE kind = 'rival_sms' AND ts::DATE BETWEEN '2024-01-30' AND '2024-02-29'
    GROUP BY msisdn
)
SELECT subscriber_id,
       coalesce(calls, 0) AS rival_calls,
       coalesce(minutes, 0) AS rival_minutes,
       coalesce(mean_minutes, 0) AS rival_mean_minutes,
       if(subscriber_id IN (SELECT subscriber_id FROM recent WHERE kind = 'called_rival'), 1, 0) AS called_rival,
       coalesce(received, 0) AS sms_total,
       coalesce(offers, 0) AS sms_offers
FROM {postpaid_base}
LEFT JOIN pitches USING (subscriber_id)
LEFT JOIN messages USING (msisdn)
