WITH riders AS {port_recurrence_snapshot},
listed AS (
    SELECT 'win_back' AS call_list, * FROM riders
    WHERE in_base = 1 AND active = 0 AND months_since <= 4.5 AND mean_gap <= 4.5
    UNION ALL
    SELECT 'due_to_leave', * FROM riders WHERE last_holder = 'OWN' AND months_since BETWEEN 3 AND 5
), clients AS (
    SELECT msisdn, client_key
    FROM subscriber_month
    WHERE period <= 202402
    QUALIFY row_number() OVER (PARTITION BY msisdn ORDER BY period DESC, row_id DESC) = 1
)
SELECT call_list, msisdn, client_key, months_since, mean_gap
FROM listed
LEFT JOIN clients USING (msisdn)
