SELECT anio, mes, pais, count(DISTINCT usuario_id) AS usuarios_visitantes,
       count(DISTINCT usuario_id) FILTER (is_purchase) AS usuarios_compradores,
       round(10000 * usuarios_compradores / usuarios_visitantes) / 100 AS conversion_rate_pct
FROM ${user_facts} JOIN dw_fecha ON id = fecha_id
WHERE pais IS NOT NULL
GROUP BY anio, mes, pais
