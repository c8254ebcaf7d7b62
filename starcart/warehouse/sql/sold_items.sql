-- The items that are sales, each with the SKU and price of its current product version, if any.
SELECT i.*, p.sku, p.precio AS precio_vigente
FROM ${keyed_items} i
LEFT JOIN ${dim_producto} p ON p.sku = i.item_id AND p.is_current
WHERE i.event_name = 'purchase' AND i.orden_id IS NOT NULL
