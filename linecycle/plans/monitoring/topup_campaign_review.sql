SELECT s.pred_ymd,
       CASE WHEN s.amount IN (1000, 5000, 10000) THEN s.amount::BIGINT::VARCHAR
            WHEN s.amount > 1000 AND s.amount < 5000 THEN '1001-4999'
            WHEN s.amount > 5000 AND s.amount < 10000 THEN '5001-9999'
            WHEN s.amount > 10000 THEN 'MAYOR 10000' END AS band,
       cell,
       count(*) AS scores,
       sum(recharges)::BIGINT AS recharges,
       sum(o.amount) AS amount,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY s.pred_ymd) AS pct
FROM model_score s
JOIN {topup_outcome_table} o USING (score_id)
WHERE version = 'V2.1'
GROUP BY s.pred_ymd, band, cell
