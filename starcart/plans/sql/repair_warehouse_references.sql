WITH rules (tabla, columna) AS (
    SELECT 'dw_producto', 'categoria_id'
    UNION ALL SELECT 'dw_ventas', unnest(['dispositivo_id', 'fecha_id', 'producto_id', 'usuario_id'])
    UNION ALL
    SELECT 'dw_eventos', unnest(['dispositivo_id', 'fecha_id', 'producto_id', 'usuario_id', 'pagina_id', 'venta_id'])
), referring (tabla, document) AS (
    SELECT 'dw_producto', to_json(t) FROM dw_producto t
    UNION ALL SELECT 'dw_ventas', to_json(t) FROM dw_ventas t
    UNION ALL SELECT 'dw_eventos', to_json(t) FROM dw_eventos t
), pointers AS (
    SELECT tabla, columna, true AS present, (document ->> columna)::BIGINT AS id FROM referring JOIN rules USING (tabla)
), targets (columna, id, kept, added) AS (
    SELECT 'usuario_id', id, max(id) OVER (PARTITION BY user_key), false FROM dw_usuario
    UNION ALL SELECT 'categoria_id', id, max(id) OVER (PARTITION BY nombre), false FROM dw_categoria
    UNION ALL SELECT 'pagina_id', id, max(id) OVER (PARTITION BY url), false FROM dw_pagina
    UNION ALL
    SELECT 'dispositivo_id', id,
           max(id) OVER (PARTITION BY tipo, sistema_operativo, navegador, canal, canal_nombre, brand, model, idioma),
           false
    FROM dw_dispositivo
    UNION ALL SELECT 'producto_id', id, id, false FROM dw_producto
    UNION ALL SELECT 'venta_id', venta_id, venta_id, false FROM dw_ventas
    UNION ALL SELECT 'fecha_id', id, id, false FROM dw_fecha
    UNION ALL
    SELECT DISTINCT columna, id, id, true FROM pointers ANTI JOIN dw_fecha USING (id)
    WHERE columna = 'fecha_id' AND id BETWEEN 10000101 AND 99991231 AND try_strptime(id::VARCHAR, '%Y%m%d') IS NOT NULL
)
SELECT tabla, columna, count(*) FILTER (kept <> id) AS moved_rows, count(*) FILTER (added) AS dated_rows,
       count(id) - count(kept) AS cleared_rows, count(present) - count(kept) AS null_rows,
       count(DISTINCT kept) AS used_targets,
       (SELECT count(DISTINCT kept) FROM targets t WHERE t.columna = rules.columna) AS target_rows
FROM rules LEFT JOIN pointers USING (tabla, columna) LEFT JOIN targets USING (columna, id)
GROUP BY tabla, columna
