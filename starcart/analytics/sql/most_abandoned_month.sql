SELECT *, lag(rank_num) OVER (PARTITION BY producto_id ORDER BY anio, mes) - rank_num AS delta_rank
FROM (
    SELECT anio, mes, producto_id, nombre, sum(added)::BIGINT AS agregado, sum(sold)::BIGINT AS comprado,
           agregado - comprado AS abandonados,
           rank() OVER (PARTITION BY anio, mes ORDER BY abandonados DESC) AS rank_num
    FROM ${cart_movements} JOIN dw_fecha ON id = fecha_id
    GROUP BY anio, mes, producto_id, nombre
    HAVING abandonados > 0
)
QUALIFY rank_num <= 10
