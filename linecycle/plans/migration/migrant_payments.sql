SELECT period AS cohort,
       date_diff('month', month_start, pay_ts)::INT AS month_offset,
       count(DISTINCT subscriber_id) AS payers,
       count(*) AS settled_bills,
       sum(coalesce(-b.paid, 0)) AS paid,
       sum(sum(coalesce(-b.paid, 0))) OVER (PARTITION BY period ORDER BY month_offset) AS paid_to_date
FROM (SELECT DISTINCT subscriber_id, period, month_start FROM {migration_departures})
JOIN bill b USING (subscriber_id)
WHERE balance = 0 AND pay_ts >= month_start
GROUP BY period, month_offset
