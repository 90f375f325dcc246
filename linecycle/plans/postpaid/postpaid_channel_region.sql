SELECT row_id,
       subscriber_id,
       CASE d.channel WHEN 'Tiendas' THEN 'Shops'
                      WHEN 'Fuerza De Venta Indirecta' THEN 'Dealers'
                      WHEN 'Outbound' THEN 'Outbound'
                      WHEN 'Inbound' THEN 'Inbound'
                      WHEN 'Kioscos' THEN 'Kiosks'
                      WHEN 'Ventas Online' THEN 'eCommerce'
                      WHEN 'Tiendas Express' THEN 'Express Shops'
                      WHEN 'Cadenas' THEN 'Retail'
                      ELSE 'OTROS' END AS channel,
       CASE WHEN client_region IN ('Capital D.C.', 'Capital, D.C.') THEN 'Capital'
            WHEN client_region IN ('Valdora', 'Montelar') THEN 'Regional Norte'
            WHEN client_region IN ('Ilmería', 'Peñalta') THEN 'Regional Sur'
            WHEN d.region = '-2' THEN 'IND'
            ELSE coalesce(d.region, 'REV') END AS region,
       CASE WHEN port_origin IN ('ALFA', 'BETA', 'GAMA') THEN port_origin
            WHEN port_origin IS NULL THEN 'LINEA NUEVA'
            ELSE 'OTROS' END AS origin,
       coalesce(upper(client_gender), 'SIN CLASIFICAR') AS gender
FROM subscriber_month
LEFT JOIN dealer d USING (dealer_key)
WHERE service = 'Postpaid' AND period = 202402
