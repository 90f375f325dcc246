SELECT period, service, movement, movement_type,
       count(*) AS total,
       count(DISTINCT subscriber_id) AS lines,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY period, service) AS pct_of_month,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY period, service, movement) AS pct_of_movement
FROM subscriber_month
GROUP BY period, service, movement, movement_type
