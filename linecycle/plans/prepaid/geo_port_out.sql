WITH leavers AS (
    SELECT subscriber_id, period, port_destination, make_date(period // 100, period % 100, 1) AS month_start
    FROM {prepaid_port_outs}
    WHERE period IN (202402, 202403)
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY row_id DESC) = 1
)
SELECT period, department, municipality, port_destination,
       count(DISTINCT subscriber_id) AS lines,
       coalesce(sum(bytes_total), 0) / 1048576 AS mb
FROM leavers
JOIN data_day USING (subscriber_id)
WHERE month_start - strptime(ymd::VARCHAR, '%Y%m%d')::DATE BETWEEN 1 AND 28
GROUP BY ALL
