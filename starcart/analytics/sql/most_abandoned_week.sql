SELECT *, lag(rank_num) OVER (PARTITION BY producto_id ORDER BY anio, semana) - rank_num AS delta_rank
FROM (
    SELECT anio, semana, producto_id, nombre, sum(added)::BIGINT AS agregado, sum(sold)::BIGINT AS comprado,
           agregado - comprado AS abandonados,
           rank() OVER (PARTITION BY anio, semana ORDER BY abandonados DESC) AS rank_num
    FROM ${cart_movements} JOIN ${calendar_weeks} ON id = fecha_id
    GROUP BY anio, semana, producto_id, nombre
    HAVING abandonados > 0
)
QUALIFY rank_num <= 10
