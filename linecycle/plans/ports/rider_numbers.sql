-- The numbers with four ports or more, dated or not.
SELECT msisdn FROM port_event GROUP BY msisdn HAVING count(DISTINCT port_id) >= 4
