WITH RECURSIVE holdings AS (
    SELECT DISTINCT client_key, msisdn, client_flagged FROM subscriber_month WHERE client_key NOT IN (-1, -2)
), links AS (
    SELECT DISTINCT a.client_key AS one, b.client_key AS other FROM holdings a JOIN holdings b USING (msisdn)
), reachable AS (
    SELECT client_key, client_key AS reached FROM holdings
    UNION
    SELECT client_key, other FROM reachable JOIN links ON one = reached
), clients AS (
    SELECT client_key, min(reached) AS group_key FROM reachable GROUP BY client_key
), flagged AS (
    SELECT DISTINCT client_key, client_flagged FROM holdings WHERE client_flagged = 1
)
SELECT client_key,
       group_key,
       count(*) OVER (PARTITION BY group_key) AS group_clients,
       count(client_flagged) OVER (PARTITION BY group_key) AS group_flagged
FROM clients
LEFT JOIN flagged USING (client_key)
