WITH joined AS (
    SELECT base.*,
           complaints, rival_calls, rival_seconds, rival_mean_seconds, rival_offers, mb, data_days,
           weekend, midweek, hours_9_17, hours_18_8,
           recharges, amount, mean_amount, first_amount, bought_package, packages, package_amount, mean_package
    FROM {prepaid_churn_base} base
    LEFT JOIN {prepaid_usage_signals} USING (subscriber_id)
    LEFT JOIN {recharge_time_profile} USING (subscriber_id)
    LEFT JOIN (FROM {recharge_package_history} WHERE span = 'all') USING (subscriber_id)
)
SELECT coalesce(COLUMNS(*), 0) FROM joined
