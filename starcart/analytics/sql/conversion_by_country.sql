SELECT pais, count(*) AS usuarios_visitantes, count(usuario_id) AS usuarios_compradores,
       usuarios_compradores AS ventas_totales,
       round(10000 * usuarios_compradores / usuarios_visitantes) / 100 AS conversion_rate_pct
FROM dw_usuario
LEFT JOIN (SELECT DISTINCT usuario_id FROM dw_ventas WHERE transaccion_exitosa) ON usuario_id = id
WHERE pais IS NOT NULL
GROUP BY pais
