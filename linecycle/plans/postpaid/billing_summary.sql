SELECT subscriber_id,
       last(debt ORDER BY bill_ts, bill_id) AS last_bill,
       avg(debt) AS mean_bill,
       sum(debt) AS billed,
       sum(-paid) AS paid,
       count(*) FILTER (debt > 0) AS bills,
       count(*) FILTER (paid < 0) AS payments,
       count(*) FILTER (days_late <= 0) AS on_time,
       count(*) FILTER (days_late > 0) AS late
FROM bill
WHERE bill_ts::DATE <= '2024-02-29'
GROUP BY subscriber_id
