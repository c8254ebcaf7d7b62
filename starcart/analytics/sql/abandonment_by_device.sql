SELECT tipo AS dispositivo, count(DISTINCT usuario_id) AS usuarios_checkout,
       count(DISTINCT buyer) AS usuarios_con_compra, count(DISTINCT quitter) AS usuarios_abandono,
       round(10000 * usuarios_abandono / nullif(usuarios_checkout, 0)) / 100 AS abandono_pct
FROM ${checkout_items} JOIN dw_dispositivo ON id = dispositivo_id
GROUP BY tipo
