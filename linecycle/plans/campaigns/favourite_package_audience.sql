WITH sales AS (
    SELECT *
    FROM package_sale
    WHERE service = 'Prepaid' AND ts BETWEEN TIMESTAMP '2024-03-20' - INTERVAL 90 DAY AND TIMESTAMP '2024-03-20'
), packages AS (
    SELECT subscriber_id, package AS favourite_package
    FROM sales
    GROUP BY subscriber_id, package
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, package NULLS LAST) = 1
), prices AS (
    SELECT subscriber_id, price AS favourite_price
    FROM sales
    GROUP BY subscriber_id, price
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, price NULLS LAST) = 1
), channels AS (
    SELECT subscriber_id, channel AS favourite_channel
    FROM sales
    GROUP BY subscriber_id, channel
    QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY count(*) DESC, channel NULLS LAST) = 1
)
SELECT *
FROM {package_candidates}
JOIN packages USING (subscriber_id)
JOIN prices USING (subscriber_id)
JOIN channels USING (subscriber_id)
WHERE (favourite_package = 'Mixto 3 dias 600MB' OR favourite_price = 3500)
  AND favourite_channel NOT IN ('APP', 'eCommerce', 'PORTAL')
