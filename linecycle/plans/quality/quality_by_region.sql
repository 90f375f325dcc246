SELECT period,
       region,
       count(*) AS scores,
       count(*) FILTER (prediction = 1) AS bad,
       100 * bad / scores AS bad_pct,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY period) AS pct_of_month
FROM model_score
LEFT JOIN dealer USING (dealer_key)
WHERE model = 'quality'
GROUP BY period, region
