-- Three rows per port-out: its tenure, and the count and sum of the top-ups of its last 30 days.
WITH wide AS (
    SELECT quality, port_destination,
           tenure_days::DOUBLE AS tenure_days,
           count(amount)::DOUBLE AS recharges,
           coalesce(sum(amount), 0) AS amount
    FROM {prepaid_port_outs} p
    LEFT JOIN recharge r ON r.subscriber_id = p.subscriber_id AND r.service = 'Prepaid'
                        AND ts BETWEEN end_date - INTERVAL 30 DAY AND end_date
    GROUP BY row_id, quality, port_destination, tenure_days
)
FROM wide UNPIVOT INCLUDE NULLS (x FOR measure IN (tenure_days, recharges, amount))
