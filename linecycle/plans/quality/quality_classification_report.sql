WITH labelled AS (
    SELECT cohort, lines, unnest([0, 1]) AS label,
           (cell IN ('TP', 'FN'))::INT AS truth,
           (cell IN ('TP', 'FP'))::INT AS prediction
    FROM {quality_model_followup}
)
SELECT cohort,
       label,
       sum(if(truth = label, lines, 0))::BIGINT AS support,
       sum(if(prediction = label, lines, 0))::BIGINT AS predicted,
       sum(if(truth = label AND prediction = label, lines, 0))::BIGINT AS hits,
       if(predicted = 0, 0, hits / predicted) AS "precision",
       if(support = 0, 0, hits / support) AS recall,
       if(predicted + support = 0, 0, 2 * hits / (predicted + support)) AS f1,
       100 * hits / sum(lines) AS hits_pct,
       sum(if(truth = prediction, lines, 0)) / sum(lines) AS accuracy
FROM labelled
GROUP BY cohort, label
