WITH lines AS (
    SELECT *
    FROM subscriber_month
    WHERE service = 'Postpaid' AND period = 202402
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY movement DESC, row_id DESC) = 1
)
SELECT subscriber_id,
       client_key,
       row_number() OVER (client ORDER BY start_date NULLS LAST, movement DESC, subscriber_id) AS line_number,
       count(*) OVER client AS client_lines
FROM lines
WHERE client_key NOT IN (-1, -2)
WINDOW client AS (PARTITION BY client_key)
