WITH wide AS (
    SELECT period, service, count(*) AS total,
           count(COLUMNS(['state', 'msisdn', 'client_key', 'dealer_key', 'plan_key', 'start_date', 'end_date',
                          'port_origin', 'port_destination', 'revenue', 'bill_cycle', 'rfm_segment']))
    FROM subscriber_month
    GROUP BY period, service
)
SELECT period, service, column_name, total, filled,
       filled / total AS fill_rate,
       filled / nullif(sum(filled) OVER (PARTITION BY column_name), 0) AS share_of_filled
FROM (UNPIVOT wide ON COLUMNS(* EXCLUDE (period, service, total)) INTO NAME column_name VALUE filled)
