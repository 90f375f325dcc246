WITH moves AS (
    SELECT DISTINCT * FROM port_event WHERE holder <> donor
), scoped AS (
    SELECT 'all' AS scope, * FROM moves
    UNION ALL
    SELECT 'riders', * FROM moves WHERE msisdn IN {rider_numbers}
)
SELECT scope, donor, holder,
       count(port_id) AS ports,
       100 * count(port_id) / sum(count(port_id)) OVER (PARTITION BY scope, donor) AS pct
FROM (SELECT DISTINCT scope, donor FROM scoped)
JOIN (SELECT DISTINCT scope, holder FROM scoped) USING (scope)
LEFT JOIN scoped USING (scope, donor, holder)
GROUP BY scope, donor, holder
