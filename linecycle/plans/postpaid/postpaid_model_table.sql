SELECT subscriber_id,
       avg(port_churn) OVER (PARTITION BY m.activation) AS activation,
       avg(port_churn) OVER (PARTITION BY m.origin) AS origin,
       avg(port_churn) OVER (PARTITION BY m.plan_family) AS plan_family,
       avg(port_churn) OVER (PARTITION BY m.plan_type) AS plan_type,
       avg(port_churn) OVER (PARTITION BY m.channel) AS channel,
       avg(port_churn) OVER (PARTITION BY m.gender) AS gender,
       avg(port_churn) OVER (PARTITION BY m.region) AS region,
       avg(port_churn) OVER (PARTITION BY m.main_network) AS main_network,
       avg(port_churn) OVER (PARTITION BY m.recurrence) AS recurrence,
       avg(port_churn) OVER (PARTITION BY m.credit_risk) AS credit_risk,
       churn,
       port_churn
FROM {postpaid_churn_mart} m
WHERE high_risk = 0 AND port_created = 0
