-- Each row's bytes are rounded to hundredths of a gigabyte, which are 1e7 bytes.
WITH traffic AS (
    FROM data_day UNION ALL BY NAME FROM voice_day
)
SELECT subscriber_id,
       coalesce(sum(round(bytes_total / 1e7)), 0) / 100 AS gb_30d,
       coalesce(sum(round((own_3g + alfa_3g + beta_3g + gama_3g + other_3g) / 1e7)), 0) / 100 AS gb_3g_30d,
       coalesce(sum(round((alfa_3g + beta_3g + beta_4g + gama_3g + other_3g) / 1e7)), 0) / 100 AS gb_roaming_30d,
       coalesce(sum(round((own_3g + own_4g) / 1e7)), 0) / 100 AS gb_own_30d,
       coalesce(sum(duration) FILTER (direction = 'SALIENTE'), 0) AS minutes_out_30d,
       coalesce(sum(duration) FILTER (direction = 'ENTRANTE'), 0) AS minutes_in_30d,
       (count(DISTINCT ymd) FILTER (direction = 'SALIENTE' AND duration > 0))::INT AS days_out_30d,
       (count(DISTINCT ymd) FILTER (direction = 'ENTRANTE' AND duration > 0))::INT AS days_in_30d
FROM traffic
WHERE service = 'Postpaid' AND subscriber_id IS NOT NULL AND ymd BETWEEN 20240130 AND 20240228
GROUP BY subscriber_id
