WITH filled (tabla, row_count, columna, filled_rows) AS (
    FROM (SELECT 'dw_fecha' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_fecha)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_usuario' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_usuario)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_dispositivo' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_dispositivo)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_categoria' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_categoria)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_producto' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_producto)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_pagina' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_pagina)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_ventas' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_ventas)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
    UNION ALL
    FROM (SELECT 'dw_eventos' AS t, count(*) AS n, count(COLUMNS(*)) FROM dw_eventos)
    UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (t, n))))
)
SELECT tabla, columna, row_count, row_count - filled_rows AS null_count,
       columna IN ('id', 'evento_id', 'fecha', 'user_key', 'producto_activo_desde')
           OR tabla || '.' || columna IN ('dw_ventas.venta_id', 'dw_categoria.nombre') AS required,
       NOT required OR null_count = 0 AS passed
FROM filled
