SELECT period AS cohort, topic AS campaign, count(*) AS calls, count(DISTINCT msisdn) AS numbers
FROM (SELECT DISTINCT msisdn, period, month_start FROM {migration_departures})
JOIN line_event USING (msisdn)
WHERE kind = 'campaign_call' AND detail IN ('Si', 'Yes') AND ts >= month_start - INTERVAL 1 MONTH
GROUP BY ALL
