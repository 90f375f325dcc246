WITH segments (segment, pattern) AS (
    VALUES ('all', '%'), ('stay', 'PERMANECE'), ('gross', 'GROSS ADDS%'), ('churn', 'CHURN%'),
           ('port', 'CHURN PORTACION'), ('inactivity', 'CHURN INACTIVIDAD')
)
SELECT segment,
       dealer_name,
       count(*) AS total,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY segment) AS share_pct,
       churn_pct AS history_churn_pct
FROM subscriber_month
JOIN dealer USING (dealer_key)
JOIN {dealer_history} USING (dealer_name)
JOIN segments ON movement_type LIKE pattern
WHERE service = 'Prepaid' AND period = 202403
GROUP BY segment, dealer_name, churn_pct
