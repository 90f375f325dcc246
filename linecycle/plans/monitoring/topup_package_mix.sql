WITH outcomes AS (
    SELECT score_id, subscriber_id, cell,
           strptime(pred_ymd::VARCHAR, '%Y%m%d')::DATE AS pred_day,
           count(*) OVER (PARTITION BY cell) AS in_cell
    FROM {topup_outcome_table}
)
SELECT cell, package,
       count(DISTINCT score_id) AS scores,
       count(*) AS purchases,
       coalesce(sum(price), 0) AS amount,
       100 * scores / in_cell AS pct
FROM outcomes
JOIN package_sale USING (subscriber_id)
WHERE ts::DATE BETWEEN pred_day AND pred_day + 5
GROUP BY cell, package, in_cell
