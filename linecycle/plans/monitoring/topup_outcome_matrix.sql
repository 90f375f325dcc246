WITH candidates AS (
    SELECT s.pred_ymd, version, cell AS actual, unnest(['TP', 'FP', 'FN', 'TN']) AS candidate
    FROM model_score s
    JOIN {topup_outcome_table} USING (score_id)
)
SELECT pred_ymd, version, candidate AS cell,
       count(*) FILTER (actual = candidate) AS total,
       100 * total / count(*) AS pct
FROM candidates
GROUP BY pred_ymd, version, candidate
