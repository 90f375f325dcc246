WITH scores AS (
    SELECT *,
           strptime(pred_ymd::VARCHAR, '%Y%m%d')::DATE AS pred_day,
           row_number() OVER (PARTITION BY subscriber_id ORDER BY pred_ymd, score_id)::INT AS nth
    FROM model_score
    WHERE model = 'topup'
), topups AS (
    SELECT score_id, count(event_id) AS recharges, coalesce(sum(r.amount), 0) AS amount
    FROM scores s
    LEFT JOIN recharge r ON r.subscriber_id = s.subscriber_id AND ts::DATE BETWEEN pred_day AND pred_day + 5
    GROUP BY score_id
), sales AS (
    SELECT score_id, count(sale_id) AS packages, coalesce(sum(price), 0) AS package_amount
    FROM scores s
    LEFT JOIN package_sale p ON p.subscriber_id = s.subscriber_id AND ts::DATE BETWEEN pred_day AND pred_day + 5
    GROUP BY score_id
), next_topups AS (
    SELECT score_id, ts AS next_ts, r.amount AS next_amount, (ts::DATE - pred_day)::INT AS days_to_next
    FROM scores s
    JOIN recharge r ON r.subscriber_id = s.subscriber_id AND ts >= pred_day
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY ts, event_id) = 1
)
SELECT score_id, subscriber_id, pred_ymd, nth,
       if(prediction = 1, if(recharges > 0, 'TP', 'FP'), if(recharges > 0, 'FN', 'TN')) AS cell,
       recharges,
       topups.amount,
       if(recharges > 0, topups.amount / recharges, 0) AS mean_amount,
       packages, package_amount, next_ts, next_amount, days_to_next
FROM scores
JOIN topups USING (score_id)
JOIN sales USING (score_id)
LEFT JOIN next_topups USING (score_id)
