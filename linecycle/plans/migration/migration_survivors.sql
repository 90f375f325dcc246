WITH stays AS (
    SELECT m.subscriber_id, m.period AS cohort,
           date_diff('month', month_start, make_date(s.period // 100, s.period % 100, 1)) AS later
    FROM {migration_departures} m
    LEFT JOIN subscriber_month s
           ON s.subscriber_id = m.subscriber_id AND s.service = 'Postpaid' AND s.movement_type = 'PERMANECE'
)
SELECT subscriber_id, cohort,
       max(if(later = 1, 1, 0)) AS month_1,
       max(if(later = 2, 1, 0)) AS month_2,
       max(if(later = 3, 1, 0)) AS month_3,
       max(if(later = 4, 1, 0)) AS month_4
FROM stays
GROUP BY ALL
