SELECT producto_id, nombre, sum(added)::BIGINT AS agregado, sum(sold)::BIGINT AS comprado,
       agregado - comprado AS abandonados
FROM ${cart_movements}
GROUP BY producto_id, nombre
HAVING abandonados > 0
