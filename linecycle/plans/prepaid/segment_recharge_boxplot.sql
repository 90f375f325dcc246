WITH lines AS (
    SELECT subscriber_id,
           CASE left(rfm_segment, 1) WHEN '1' THEN 'Gross' WHEN '2' THEN 'Recurrente'
                                     WHEN '3' THEN 'Esporadico' WHEN '4' THEN 'Sin ingresos' END AS rfm_class,
           date_diff('month', start_date, DATE '2024-03-01') AS months
    FROM subscriber_month
    WHERE service = 'Prepaid' AND period = 202403
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY row_id DESC) = 1
), spending AS (
    SELECT rfm_class, if(months < 1, sum(amount), round(sum(amount) / months)) AS x
    FROM lines
    JOIN recharge USING (subscriber_id)
    WHERE service = 'Prepaid' AND ts < DATE '2024-04-01'
      AND amount IS NOT NULL AND rfm_class IS NOT NULL AND months IS NOT NULL
    GROUP BY subscriber_id, rfm_class, months
), boxes AS (
    SELECT rfm_class, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median, quantile_cont(x, 0.75) AS q3
    FROM spending
    GROUP BY rfm_class
)
SELECT rfm_class, count(*) AS lines, q1, median, q3,
       min(x) FILTER (x >= q1 - 1.5 * (q3 - q1)) AS whisker_low,
       max(x) FILTER (x <= q3 + 1.5 * (q3 - q1)) AS whisker_high,
       count(*) FILTER (x < q1 - 1.5 * (q3 - q1) OR x > q3 + 1.5 * (q3 - q1)) AS outliers
FROM spending
JOIN boxes USING (rfm_class)
GROUP BY ALL
