-- The postpaid lines that are active on the snapshot day; a line may repeat.
SELECT subscriber_id
FROM subscriber_month
WHERE service = 'Postpaid' AND state = 'Active' AND period = 202402
  AND (end_date IS NULL OR end_date::DATE >= '2024-02-29')
