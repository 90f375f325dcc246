WITH members AS (
    SELECT DISTINCT subscriber_id, period AS cohort
    FROM subscriber_month
    WHERE service = 'Prepaid' AND movement = 'ACTIVACION'
), endings AS (
    SELECT cohort, lead(state) OVER backwards AS previous_state, state AS last_state, movement_type AS last_movement
    FROM members
    JOIN subscriber_month USING (subscriber_id)
    WHERE service = 'Prepaid' AND period > cohort
    WINDOW backwards AS (PARTITION BY subscriber_id, cohort ORDER BY period DESC, row_id DESC)
    QUALIFY row_number() OVER backwards = 1
)
SELECT *, count(*) AS lines FROM endings GROUP BY ALL
