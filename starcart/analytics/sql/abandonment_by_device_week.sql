SELECT anio, semana, tipo AS dispositivo, count(DISTINCT usuario_id) AS usuarios_checkout,
       count(DISTINCT buyer) AS usuarios_con_compra, count(DISTINCT quitter) AS usuarios_abandono,
       round(10000 * usuarios_abandono / nullif(usuarios_checkout, 0)) / 100 AS abandono_pct
FROM ${checkout_items}
JOIN ${calendar_weeks} w ON w.id = fecha_id
JOIN dw_dispositivo d ON d.id = dispositivo_id
GROUP BY anio, semana, tipo
