WITH prepaid AS (
    SELECT * FROM subscriber_month WHERE service = 'Prepaid'
), members AS (
    SELECT subscriber_id, period AS cohort, prediction
    FROM model_score
    SEMI JOIN (FROM prepaid WHERE movement = 'ACTIVACION') USING (subscriber_id, period)
    WHERE model = 'quality' AND period <= 202312
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY pred_ymd DESC, score_id DESC) = 1
), followed AS (
    SELECT cohort, prediction, movement_type AS last_movement, state AS last_state,
           strftime(end_date, '%Y%m')::INT AS churn_period,
           date_diff('month', make_date(cohort // 100, cohort % 100, 1), end_date) IN (1, 2, 3) AS early
    FROM members m
    LEFT JOIN prepaid p ON p.subscriber_id = m.subscriber_id AND period > cohort
    QUALIFY row_number() OVER (PARTITION BY m.subscriber_id, cohort ORDER BY period DESC, row_id DESC) = 1
), counted AS (
    SELECT cohort,
           if(prediction = 1, if(early, 'TP', 'FP'), if(early, 'FN', 'TN')) AS cell,
           last_movement, last_state, churn_period,
           count(*) AS lines
    FROM followed
    GROUP BY ALL
)
SELECT *,
       100 * lines / sum(lines) OVER (PARTITION BY cohort) AS pct_of_cohort,
       100 * lines / sum(lines) OVER (PARTITION BY cohort, cell) AS pct_of_cell
FROM counted
