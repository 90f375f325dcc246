SELECT score_id, subscriber_id, pred_ymd, prediction, package,
       count(*) AS purchases,
       coalesce(sum(price), 0) AS package_amount
FROM model_score
JOIN package_sale USING (subscriber_id)
WHERE model = 'topup' AND ts::DATE - strptime(pred_ymd::VARCHAR, '%Y%m%d')::DATE BETWEEN 0 AND 5
GROUP BY ALL
