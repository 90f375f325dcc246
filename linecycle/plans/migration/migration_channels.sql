SELECT period, channel, subchannel,
       count(*) AS lines,
       100 * count(*) / sum(count(*)) OVER (PARTITION BY period) AS pct
FROM {migration_arrivals}
LEFT JOIN dealer USING (dealer_key)
GROUP BY period, channel, subchannel
