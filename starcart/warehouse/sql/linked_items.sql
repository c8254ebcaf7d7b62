-- Every item with the product version of its time and its user's next purchase of the SKU.
WITH items AS MATERIALIZED ${keyed_items}, next_sales AS (
    SELECT i.user_pseudo_id, i.item_id, i.event_timestamp,
           min({'purchase_timestamp': s.event_timestamp, 'orden_id': s.orden_id}) AS next_sale
    FROM items i
    JOIN ${sold_items} s ON s.user_pseudo_id = i.user_pseudo_id AND s.sku = i.item_id
     AND s.event_timestamp - i.event_timestamp BETWEEN 0 AND 168 * 3600000000
    GROUP BY ALL
)
SELECT i.*, n.next_sale, p.precio, p.producto_activo_desde, p.producto_activo_hasta
FROM items i
LEFT JOIN next_sales n USING (user_pseudo_id, item_id, event_timestamp)
LEFT JOIN ${dim_producto} p ON p.sku = i.item_id
 AND make_timestamp(i.event_timestamp)
     BETWEEN p.producto_activo_desde AND coalesce(p.producto_activo_hasta, 'infinity')
