SELECT score_id, subscriber_id, pred_ymd, version, prediction, event_id, ts, r.amount
FROM model_score
JOIN recharge r USING (subscriber_id)
WHERE model = 'topup' AND ts::DATE - strptime(pred_ymd::VARCHAR, '%Y%m%d')::DATE BETWEEN 0 AND 5
