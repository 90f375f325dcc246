SELECT subscriber_id,
       count(*) FILTER (dayname(ts) = 'Sunday') AS sun,
       count(*) FILTER (dayname(ts) = 'Monday') AS mon,
       count(*) FILTER (dayname(ts) = 'Tuesday') AS tue,
       count(*) FILTER (dayname(ts) = 'Wednesday') AS wed,
       count(*) FILTER (dayname(ts) = 'Thursday') AS thu,
       count(*) FILTER (dayname(ts) = 'Friday') AS fri,
       count(*) FILTER (dayname(ts) = 'Saturday') AS sat,
       fri + sat + sun AS weekend,
       count(*) - weekend AS midweek,
       count(*) FILTER (ts::TIME >= '09:00:00' AND ts::TIME < '18:00:00') AS hours_9_17,
       count(*) - hours_9_17 AS hours_18_8
FROM recharge
WHERE service = 'Prepaid' AND ts::DATE <= '2024-01-31'
GROUP BY subscriber_id
