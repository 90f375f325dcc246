WITH cut_off AS (
    SELECT *
    FROM subscriber_month
    WHERE service = 'Prepaid' AND movement_type = 'CHURN INACTIVIDAD'
    QUALIFY row_number() OVER (PARTITION BY subscriber_id, period ORDER BY row_id DESC) = 1
)
SELECT period, region, day(end_date)::INT AS day_of_month, coalesce(quality, 0) AS quality, count(*) AS lines
FROM cut_off
LEFT JOIN dealer USING (dealer_key)
LEFT JOIN {latest_quality} USING (subscriber_id)
GROUP BY ALL
