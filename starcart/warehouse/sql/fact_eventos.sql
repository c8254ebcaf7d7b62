-- Without evento_id, which numbers the rows in any order.
SELECT i.event_timestamp, i.event_name AS tipo, i.user_pseudo_id AS user_key, i.item_id, i.fecha_id,
       i.dispositivo_tipo, i.url AS pagina_url, i.producto_activo_desde,
       CASE WHEN s.sku IS NOT NULL THEN 'exact' WHEN i.next_sale IS NOT NULL THEN 'next' END AS link_kind,
       coalesce(s.orden_id, i.next_sale.orden_id) AS orden_id,
       coalesce(s.event_timestamp, i.next_sale.purchase_timestamp) AS venta_timestamp, 1::BIGINT AS cantidad
FROM ${linked_items} i
LEFT JOIN ${sold_items} s ON s.orden_id = i.orden_id AND s.sku = i.item_id
