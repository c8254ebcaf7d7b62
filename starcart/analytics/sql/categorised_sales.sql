-- Every sale with its category, if it has one.
SELECT v.*, c.id AS categoria_id, c.nombre AS categoria_nombre
FROM dw_ventas v
LEFT JOIN dw_producto p ON p.id = v.producto_id
LEFT JOIN dw_categoria c ON c.id = p.categoria_id
