WITH exits AS (
    SELECT subscriber_id, end_date::DATE AS exit_day
    FROM subscriber_month
    WHERE service = 'Postpaid' AND period = 202403 AND state = 'Termination' AND movement_type LIKE '%CHURN%'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY start_date DESC NULLS LAST, row_id DESC) = 1
)
SELECT churn_type, exit_day,
       count(*) AS lines,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY churn_type) AS pct_of_type
FROM {postpaid_base}
LEFT JOIN exits USING (subscriber_id)
GROUP BY churn_type, exit_day
