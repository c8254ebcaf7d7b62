-- The units that went into carts and that were sold, for known products.
SELECT m.*, p.nombre
FROM (
    SELECT producto_id, fecha_id, cantidad AS added, 0 AS sold FROM dw_eventos WHERE tipo = 'add_to_cart'
    UNION ALL
    SELECT producto_id, fecha_id, NULL, cantidad FROM dw_ventas
) m
JOIN dw_producto p ON p.id = m.producto_id
