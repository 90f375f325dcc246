WITH timed AS (
    SELECT *, 12 * (churn_period // 100 - cohort // 100) + churn_period % 100 - cohort % 100 AS months
    FROM {quality_model_followup}
)
SELECT cell,
       last_movement,
       sum(if(months = 1, lines, 0))::BIGINT AS month_1,
       sum(if(months = 2, lines, 0))::BIGINT AS month_2,
       sum(if(months = 3, lines, 0))::BIGINT AS month_3,
       sum(if(months NOT IN (1, 2, 3), lines, 0))::BIGINT AS other_month,
       sum(if(months IS NULL, lines, 0))::BIGINT AS not_ended
FROM timed
GROUP BY cell, last_movement
