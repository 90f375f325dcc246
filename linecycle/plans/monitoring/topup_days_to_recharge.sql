SELECT prediction, days_to_next,
       count(*) AS scores,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY prediction) AS pct,
       avg(next_amount) AS mean_next_amount
FROM model_score
JOIN {topup_outcome_table} USING (score_id)
GROUP BY prediction, days_to_next
