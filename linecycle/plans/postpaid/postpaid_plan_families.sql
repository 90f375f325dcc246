WITH plans AS (
    SELECT offer_key AS plan_key, upper(name) AS title, upper(commercial_type) AS market FROM offer_catalog
)
SELECT row_id,
       subscriber_id,
       CASE WHEN market IN ('BROADBAND', 'B2B') THEN market
            WHEN contains(title, 'PLAN XS') THEN 'PLAN XS'
            WHEN regexp_matches(title, 'PLAN S|AA 25.GB', 's') THEN 'PLAN S'
            WHEN contains(title, 'PLAN M') THEN 'PLAN M'
            WHEN regexp_matches(title, 'ILI(M|MI)?.GB', 's') THEN 'PLAN ILIMITADO'
            WHEN contains(title, 'PLAN L') THEN 'PLAN L'
            WHEN contains(title, 'PLAN XL') THEN 'PLAN XL'
            WHEN contains(title, 'MÓVIL') THEN 'INT MÓVIL'
            ELSE 'OTROS' END AS plan_family,
       if(market IN ('BROADBAND', 'MOBILE', 'B2B'), market, 'SIN DEFINIR') AS plan_type,
       coalesce([d FOR d IN ['01', '05', '10', '15', '20', '25'] IF contains(bill_cycle, d)][1]::INT, 0) AS cycle
FROM subscriber_month
LEFT JOIN plans USING (plan_key)
WHERE service = 'Postpaid' AND period = 202402
