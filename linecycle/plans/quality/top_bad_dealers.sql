WITH bad AS (
    SELECT period, dealer_name, start_date::DATE AS start_day
    FROM subscriber_month
    JOIN {latest_quality} USING (subscriber_id)
    LEFT JOIN dealer USING (dealer_key)
    WHERE service = 'Prepaid' AND movement = 'ACTIVACION' AND quality = 1
), peaks AS (
    SELECT period, start_day AS peak_day
    FROM bad
    WHERE start_day IS NOT NULL
    GROUP BY period, start_day
    QUALIFY row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, start_day) = 1
)
SELECT period,
       row_number() OVER (PARTITION BY period ORDER BY count(*) DESC, dealer_name)::INT AS place,
       dealer_name,
       count(*) AS bad_activations,
       peak_day,
       count(*) FILTER (start_day = peak_day) AS on_peak_day
FROM bad
LEFT JOIN peaks USING (period)
WHERE dealer_name IS NOT NULL
GROUP BY period, dealer_name, peak_day
QUALIFY place <= 10
