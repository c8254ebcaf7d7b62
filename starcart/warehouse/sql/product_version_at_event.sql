SELECT user_pseudo_id, event_timestamp, event_name, item_position, item_id,
       precio, producto_activo_desde, producto_activo_hasta
FROM ${linked_items}
