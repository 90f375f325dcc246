SELECT p.period, prediction, count(*) AS total, count(DISTINCT subscriber_id) AS lines
FROM {prepaid_port_outs} p
JOIN model_score USING (subscriber_id)
WHERE model = 'quality' AND start_ymd = strftime(start_date, '%Y%m%d')::INT
GROUP BY ALL
