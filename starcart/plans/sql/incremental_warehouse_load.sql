WITH items AS MATERIALIZED ${keyed_items}, history AS MATERIALIZED ${merge_producto_history}, sales AS (
    SELECT orden_id, item_id, item_id IN (SELECT sku FROM history WHERE is_current) AS has_product
    FROM items
    WHERE event_name = 'purchase' AND orden_id IS NOT NULL
), added AS (
    SELECT 'dim_fecha' AS tabla, count(*) AS rows_added FROM ${insert_new_fechas} WHERE is_new
    UNION ALL SELECT 'dim_usuario', count(*) FROM ${insert_new_usuarios} WHERE stored_id IS NULL
    UNION ALL SELECT 'dim_dispositivo', count(*) FROM (SELECT device FROM ${keyed_events} EXCEPT ${stored_devices})
    UNION ALL SELECT 'dim_categoria', count(*) FROM ${insert_new_categorias} WHERE stored_id IS NULL
    UNION ALL SELECT 'dim_producto', count(*) FROM history WHERE stored_id IS NULL
    UNION ALL SELECT 'dim_pagina', count(*) FROM ${upsert_pagina} WHERE stored_id IS NULL
    UNION ALL SELECT 'fact_ventas', count(*) FROM sales
    UNION ALL SELECT 'fact_eventos', count(*)
              FROM items LEFT JOIN (SELECT * FROM sales WHERE has_product) USING (orden_id, item_id)
)
SELECT tabla, row_count AS rows_before, rows_added, row_count + rows_added AS rows_after
FROM ${table_counts} JOIN added USING (tabla)
