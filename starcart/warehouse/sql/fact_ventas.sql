-- Without venta_id, which numbers the rows in any order.
SELECT orden_id, fecha_id, user_pseudo_id AS user_key, sku, precio_vigente, dispositivo_tipo,
       round(quantity)::BIGINT AS cantidad, coalesce(item_revenue, price) AS monto,
       true AS transaccion_exitosa, 0::DECIMAL(18, 2) AS descuento
FROM ${sold_items}
