SELECT orden_id, usuario_id, producto_id, cantidad, monto, min(venta_id) AS first_venta_id, count(*) AS copies,
       coalesce((count(*) - 1) * monto, 0)::DECIMAL(28, 2) AS surplus_revenue
FROM dw_ventas
GROUP BY orden_id, usuario_id, producto_id, cantidad, monto
HAVING count(*) > 1
