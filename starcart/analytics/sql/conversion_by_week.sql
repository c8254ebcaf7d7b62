SELECT anio, semana, count(DISTINCT usuario_id) FILTER (is_event AND pais IS NOT NULL) AS usuarios_visitantes,
       count(DISTINCT usuario_id) FILTER (is_purchase) AS usuarios_compradores,
       round(10000 * usuarios_compradores / nullif(usuarios_visitantes, 0)) / 100 AS conversion_rate_pct
FROM ${user_facts} JOIN ${calendar_weeks} ON id = fecha_id
GROUP BY anio, semana
HAVING usuarios_visitantes + usuarios_compradores > 0
