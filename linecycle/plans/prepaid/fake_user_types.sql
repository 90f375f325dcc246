WITH lines AS (
    SELECT subscriber_id, id_kind, free_wallet,
           (SELECT coalesce(sum(bytes_total), 0) / 1048576 FROM data_day d
            WHERE d.subscriber_id = s.subscriber_id AND ymd // 100 = 202402) AS mb,
           (SELECT coalesce(sum(duration), 0) FROM voice_day v
            WHERE v.subscriber_id = s.subscriber_id AND ymd // 100 = 202402 AND direction = 'SALIENTE') AS minutes_out
    FROM subscriber_month s
    WHERE service = 'Prepaid' AND period = 202402
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
)
SELECT subscriber_id, mb, minutes_out,
       CASE WHEN id_kind = 'CEDULAS_FAKE' AND least(mb, minutes_out) <= 1 THEN 'USUARIO FAKE'
            WHEN id_kind = 'CEDULAS_NORMAL' AND greatest(mb, minutes_out) <= 1 THEN 'USUARIO FAKE TRAFICO'
            WHEN least(mb, minutes_out) > 1 AND free_wallet > 20 THEN 'USUARIO FAKE FRAUDE'
            ELSE 'USUARIO NORMAL' END AS user_type
FROM lines
