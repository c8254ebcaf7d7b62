WITH lines AS (SELECT DISTINCT orden_id, id, nombre FROM dw_ventas JOIN dw_producto ON id = producto_id)
SELECT list_min([x.nombre, y.nombre]) AS producto_a, list_max([x.nombre, y.nombre]) AS producto_b,
       count(DISTINCT orden_id) AS veces_comprados_juntos
FROM lines x JOIN lines y USING (orden_id)
WHERE x.id <> y.id
GROUP BY ALL
ORDER BY veces_comprados_juntos DESC, producto_a NULLS LAST, producto_b NULLS LAST
LIMIT 20
