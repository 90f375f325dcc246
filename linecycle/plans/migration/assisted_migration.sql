WITH described AS (
    SELECT row_id, subscriber_id, period,
           (SELECT round(sum(amount) / 3)
            FROM recharge r
            WHERE r.subscriber_id = m.subscriber_id AND r.service = 'Prepaid'
              AND date_diff('month', ts, month_start) BETWEEN 0 AND 2) AS mean_amount,
           (SELECT topic
            FROM line_event e
            WHERE e.msisdn = m.msisdn AND kind = 'campaign_call' AND detail = 'Si' AND topic LIKE '%migra%'
              AND date_diff('month', ts, month_start) BETWEEN 0 AND 1
            ORDER BY ts DESC, entry_id DESC
            LIMIT 1) AS campaign,
           EXISTS (FROM line_event e
                   WHERE e.msisdn = m.msisdn AND kind = 'lead' AND topic = 'MIGRAS'
                     AND date_diff('month', ts, month_start) = 0)::INT AS on_lead_list
    FROM {migration_departures} m
)
SELECT m.row_id, m.subscriber_id, m.period, mean_amount,
       CASE WHEN mean_amount >= 21000 THEN '>=21000'
            WHEN mean_amount >= 11000 THEN '11000-21000'
            WHEN mean_amount >= 7000 THEN '7000-11000'
            WHEN mean_amount >= 5000 THEN '5000-7000'
            WHEN mean_amount >= 3000 THEN '3000-5000'
            WHEN mean_amount >= 1000 THEN '1000-3000'
            WHEN mean_amount >= 0 THEN '0-1000' END AS band,
       if(campaign IS NULL, 'NO_ASISTIDO', 'ASISTIDO') AS assisted,
       campaign, on_lead_list, channel, p.rfm_segment
FROM described m
LEFT JOIN {migration_arrivals} a ON a.subscriber_id = m.subscriber_id AND a.period = m.period
LEFT JOIN dealer USING (dealer_key)
LEFT JOIN {previous_segments} p ON p.subscriber_id = m.subscriber_id AND p.next_period = m.period
