SELECT period,
       measure,
       row_number() OVER (PARTITION BY period, measure ORDER BY n DESC, dealer_name)::INT AS place,
       dealer_name,
       n AS row_count,
       churn_pct
FROM {dealer_movement_matrix} UNPIVOT (n FOR measure IN (total, stay, gross, churn, churn_port, churn_inactivity))
WHERE n > 0
QUALIFY place <= 5
