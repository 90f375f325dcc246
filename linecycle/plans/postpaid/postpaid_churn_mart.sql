WITH joined AS (
    SELECT * EXCLUDE (row_id, months, client_key, client_lines, code_day, order_day)
    FROM {postpaid_base}
    JOIN {postpaid_channel_region} USING (subscriber_id, row_id)
    JOIN {postpaid_plan_families} USING (subscriber_id, row_id)
    LEFT JOIN {postpaid_usage_30d} USING (subscriber_id)
    LEFT JOIN {dominant_network} USING (subscriber_id)
    LEFT JOIN {voice_history_13m} USING (subscriber_id)
    LEFT JOIN {complaint_recurrence} USING (subscriber_id)
    LEFT JOIN {line_number_in_client} USING (subscriber_id)
    LEFT JOIN {billing_summary} USING (subscriber_id)
    LEFT JOIN {postpaid_risk_flags} USING (subscriber_id)
    LEFT JOIN {competitor_exposure} USING (subscriber_id)
    LEFT JOIN {port_code_activity} USING (msisdn)
), filled AS (
    SELECT subscriber_id, msisdn, churn_type, activation,
           CASE WHEN activation = 'GROSS ADDS NUEVA' THEN 'LINEA NUEVA'
                WHEN activation = 'GROSS ADDS MIGRACION' THEN 'OWN'
                WHEN activation = 'GROSS ADDS PORTACION' AND origin = 'LINEA NUEVA' THEN 'OTROS'
                ELSE origin END AS origin,
           plan_family, plan_type, channel, gender, region,
           coalesce(main_network, 'SIN TRAFICO') AS main_network,
           coalesce(recurrence, 'SIN PQRS') AS recurrence,
           coalesce(credit_risk, 'SIN RIESGO') AS credit_risk,
           coalesce(COLUMNS(* EXCLUDE (subscriber_id, msisdn, churn_type, activation, origin, plan_family, plan_type,
                                       channel, gender, region, main_network, recurrence, credit_risk)), 0)
    FROM joined
)
SELECT *,
       round(tenure_days / 3) / 10 AS months_active,
       if(mean_gb = 0, 0, (gb_30d - mean_gb) / mean_gb) AS gb_change,
       if(gb_change < 0, 1, 0) AS gb_dropped,
       if(sms_total >= 1 AND called_rival = 1, 1, 0) AS attracted,
       if(plan_price = 0, 0, 30 * gb_30d / plan_price) AS gb_per_fee_30d,
       if(plan_price = 0, 0, 30 * mean_gb / plan_price) AS gb_per_fee_usual,
       gb_per_fee_30d - gb_per_fee_usual AS gb_per_fee_change,
       plan_price * months_active AS lifetime_spend
FROM filled
