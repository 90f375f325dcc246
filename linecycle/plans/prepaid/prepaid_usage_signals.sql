WITH lines AS (
    SELECT subscriber_id, msisdn
    FROM subscriber_month
    WHERE service = 'Prepaid' AND period = 202401 AND movement_type IN ('PERMANECE', 'CHURN PORTACION')
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
), tickets AS (
    SELECT subscriber_id, count(*) AS complaints
    FROM line_event
    WHERE kind = 'ticket' AND topic = 'QUEJA' AND ts < DATE '2024-02-01'
    GROUP BY subscriber_id
), pitches AS (
    SELECT subscriber_id,
           count(*) AS rival_calls,
           sum(seconds)::BIGINT AS rival_seconds,
           round(rival_seconds / rival_calls)::BIGINT AS rival_mean_seconds
    FROM line_event
    WHERE kind = 'rival_call' AND strftime(ts, '%Y%m') = '202401'
    GROUP BY subscriber_id
), offers AS (
    SELECT msisdn, count(*) AS rival_offers
    FROM line_event
    WHERE kind = 'rival_sms' AND topic = 'OFERTA' AND strftime(ts, '%Y%m') = '202312'
    GROUP BY msisdn
), surfing AS (
    SELECT subscriber_id, round(sum(bytes_total) / 1048576)::BIGINT AS mb, count(DISTINCT ymd)::INT AS data_days
    FROM data_day
    WHERE service = 'Prepaid' AND ymd // 100 = 202401
    GROUP BY subscriber_id
), talking AS (
    SELECT subscriber_id,
           (sum(normal_calls) FILTER (direction = 'ENTRANTE'))::BIGINT AS calls_in,
           (count(DISTINCT ymd) FILTER (direction = 'ENTRANTE'))::INT AS days_in,
           (sum(normal_calls) FILTER (direction = 'SALIENTE'))::BIGINT AS calls_out,
           (count(DISTINCT ymd) FILTER (direction = 'SALIENTE'))::INT AS days_out,
           (sum(error_calls) FILTER (direction = 'SALIENTE'))::BIGINT AS errors_out,
           sum(duration) FILTER (direction = 'SALIENTE') AS minutes_out
    FROM voice_day
    WHERE service = 'Prepaid' AND ymd // 100 = 202401
    GROUP BY subscriber_id
), joined AS (
    SELECT * EXCLUDE (msisdn)
    FROM lines
    LEFT JOIN tickets USING (subscriber_id)
    LEFT JOIN pitches USING (subscriber_id)
    LEFT JOIN offers USING (msisdn)
    LEFT JOIN surfing USING (subscriber_id)
    LEFT JOIN talking USING (subscriber_id)
)
SELECT coalesce(COLUMNS(*), 0) FROM joined
