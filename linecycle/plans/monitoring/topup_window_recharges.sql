WITH scores AS (
    SELECT *, (row_number() OVER (PARTITION BY subscriber_id ORDER BY pred_ymd, score_id))::INT AS nth
    FROM model_score
    WHERE model = 'topup'
)
SELECT score_id, event_id, subscriber_id, version, pred_ymd, nth, prediction, probability, ts, r.amount, service
FROM scores
JOIN recharge r USING (subscriber_id)
WHERE ts::DATE - strptime(pred_ymd::VARCHAR, '%Y%m%d')::DATE BETWEEN 0 AND 5
