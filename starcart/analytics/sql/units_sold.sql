SELECT producto_id, nombre AS producto_nombre, sum(cantidad)::BIGINT AS total_vendido
FROM dw_ventas JOIN dw_producto ON id = producto_id
GROUP BY ALL
