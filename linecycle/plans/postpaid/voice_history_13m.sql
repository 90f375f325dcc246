WITH ways AS (
    SELECT subscriber_id, direction,
           coalesce(sum(duration), 0) / count(DISTINCT ymd // 100) AS per_month,
           coalesce(sum(duration), 0) / nullif(sum(calls), 0) AS per_call
    FROM voice_day
    WHERE ymd // 100 BETWEEN 202301 AND 202401 AND direction IN ('SALIENTE', 'ENTRANTE')
      AND subscriber_id IN {active_postpaid_lines}
    GROUP BY ALL
)
SELECT subscriber_id,
       max(per_month) FILTER (direction = 'SALIENTE') AS minutes_out_per_month,
       max(per_call) FILTER (direction = 'SALIENTE') AS minutes_out_per_call,
       max(per_month) FILTER (direction = 'ENTRANTE') AS minutes_in_per_month,
       max(per_call) FILTER (direction = 'ENTRANTE') AS minutes_in_per_call
FROM ways
GROUP BY subscriber_id
