-- Volumes are in hundredths of a gigabyte, which are 1e7 bytes.
WITH monthly AS (
    SELECT subscriber_id, round(sum(COLUMNS('^bytes_total$|_[34]g$')) / 1e7)
    FROM data_day
    WHERE service = 'Postpaid' AND ymd // 100 BETWEEN 202301 AND 202401 AND subscriber_id IN {active_postpaid_lines}
    GROUP BY subscriber_id, ymd // 100
), history AS (
    SELECT subscriber_id, count(*)::INT AS months, sum(COLUMNS('^bytes_total$|_[34]g$'))
    FROM monthly
    WHERE bytes_total > 0
    GROUP BY subscriber_id
), compared AS (
    SELECT *, [own_3g, beta_4g, beta_3g, alfa_3g, gama_3g, other_3g] AS volumes FROM history
)
SELECT subscriber_id,
       months,
       bytes_total / (100 * months) AS mean_gb,
       list_sum([0, own_3g, alfa_3g, beta_3g, gama_3g, other_3g]) / (100 * months) AS mean_gb_3g,
       list_sum([0, own_3g, own_4g]) / (100 * months) AS mean_gb_own,
       CASE WHEN list_count(volumes) < 6 THEN 'SIN TRAFICO'
            WHEN 5 * list_max(volumes) < bytes_total THEN 'OWN_4G'
            ELSE ['OWN_3G', 'BETA_4G', 'BETA_3G', 'ALFA_3G', 'GAMA_3G', 'OTHER_3G']
                 [list_position(volumes, list_max(volumes))] END AS main_network
FROM compared
