WITH labelled AS (
    SELECT prediction, (recharges > 0)::INT AS truth, nth
    FROM model_score
    JOIN {topup_outcome_table} USING (score_id)
)
SELECT scope,
       label,
       count(*) FILTER (truth = label) AS support,
       count(*) FILTER (prediction = label) AS predicted,
       count(*) FILTER (truth = label AND prediction = label) AS hits,
       if(predicted = 0, 0, hits / predicted) AS "precision",
       if(support = 0, 0, hits / support) AS recall,
       if(predicted + support = 0, 0, 2 * hits / (predicted + support)) AS f1,
       coalesce(avg((truth = prediction)::INT), 0) AS accuracy
FROM (VALUES ('all', 0), ('all', 1), ('first', 0), ('first', 1)) wanted (scope, label)
LEFT JOIN labelled ON scope = 'all' OR nth = 1
GROUP BY scope, label
