WITH checked (tabla, columna, null_rows, orphans) AS (
    SELECT 'dw_producto', 'categoria_id', count(*) - count(f.categoria_id), list(f.categoria_id)
    FROM dw_producto f ANTI JOIN dw_categoria t ON t.id = f.categoria_id
    UNION ALL
    SELECT 'dw_ventas', 'dispositivo_id', count(*) - count(f.dispositivo_id), list(f.dispositivo_id)
    FROM dw_ventas f ANTI JOIN dw_dispositivo t ON t.id = f.dispositivo_id
    UNION ALL
    SELECT 'dw_ventas', 'fecha_id', count(*) - count(f.fecha_id), list(f.fecha_id)
    FROM dw_ventas f ANTI JOIN dw_fecha t ON t.id = f.fecha_id
    UNION ALL
    SELECT 'dw_ventas', 'producto_id', count(*) - count(f.producto_id), list(f.producto_id)
    FROM dw_ventas f ANTI JOIN dw_producto t ON t.id = f.producto_id
    UNION ALL
    SELECT 'dw_ventas', 'usuario_id', count(*) - count(f.usuario_id), list(f.usuario_id)
    FROM dw_ventas f ANTI JOIN dw_usuario t ON t.id = f.usuario_id
    UNION ALL
    SELECT 'dw_eventos', 'dispositivo_id', count(*) - count(f.dispositivo_id), list(f.dispositivo_id)
    FROM dw_eventos f ANTI JOIN dw_dispositivo t ON t.id = f.dispositivo_id
    UNION ALL
    SELECT 'dw_eventos', 'fecha_id', count(*) - count(f.fecha_id), list(f.fecha_id)
    FROM dw_eventos f ANTI JOIN dw_fecha t ON t.id = f.fecha_id
    UNION ALL
    SELECT 'dw_eventos', 'producto_id', count(*) - count(f.producto_id), list(f.producto_id)
    FROM dw_eventos f ANTI JOIN dw_producto t ON t.id = f.producto_id
    UNION ALL
    SELECT 'dw_eventos', 'usuario_id', count(*) - count(f.usuario_id), list(f.usuario_id)
    FROM dw_eventos f ANTI JOIN dw_usuario t ON t.id = f.usuario_id
    UNION ALL
    SELECT 'dw_eventos', 'pagina_id', count(*) - count(f.pagina_id), list(f.pagina_id)
    FROM dw_eventos f ANTI JOIN dw_pagina t ON t.id = f.pagina_id
    UNION ALL
    SELECT 'dw_eventos', 'venta_id', count(*) - count(f.venta_id), list(f.venta_id)
    FROM dw_eventos f ANTI JOIN dw_ventas t ON t.venta_id = f.venta_id
)
SELECT tabla, columna, null_rows, coalesce(list_count(orphans), 0)::BIGINT AS orphan_rows,
       coalesce(list_unique(orphans), 0)::BIGINT AS orphan_values, orphan_rows = 0 AS passed
FROM checked
