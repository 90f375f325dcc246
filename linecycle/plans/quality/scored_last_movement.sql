WITH standing AS (
    SELECT cohort, movement_type, rfm_segment
    FROM (SELECT DISTINCT subscriber_id, period AS cohort FROM model_score WHERE model = 'quality')
    JOIN subscriber_month USING (subscriber_id)
    WHERE service = 'Prepaid' AND 12 * (period // 100 - cohort // 100) + period % 100 - cohort % 100 <= 4
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, cohort ORDER BY period DESC, row_id DESC) = 1
)
SELECT *, count(*) AS lines FROM standing GROUP BY ALL
