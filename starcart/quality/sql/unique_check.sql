WITH keys AS (
    SELECT 'events_flat', count(*)
    FROM (SELECT user_pseudo_id, event_timestamp, event_name FROM events_flat) k
    WHERE COLUMNS(*) IS NOT NULL GROUP BY k
    UNION ALL
    SELECT 'dw_fecha', count(*)
    FROM (SELECT fecha FROM dw_fecha) k
    WHERE COLUMNS(*) IS NOT NULL GROUP BY k
    UNION ALL
    SELECT 'dw_usuario', count(*)
    FROM (SELECT user_key FROM dw_usuario) k
    WHERE COLUMNS(*) IS NOT NULL GROUP BY k
    UNION ALL
    SELECT 'dw_dispositivo', count(*)
    FROM (SELECT tipo, sistema_operativo, navegador, canal, canal_nombre, brand, model, idioma FROM dw_dispositivo) k
    WHERE COLUMNS(*) IS NOT NULL GROUP BY k
    UNION ALL
    SELECT 'dw_categoria', count(*)
    FROM (SELECT nombre FROM dw_categoria) k
    WHERE COLUMNS(*) IS NOT NULL GROUP BY k
    UNION ALL
    SELECT 'dw_pagina', count(*)
    FROM (SELECT url FROM dw_pagina) k
    WHERE COLUMNS(*) IS NOT NULL GROUP BY k
)
SELECT tabla, coalesce(sum(copies), 0)::BIGINT AS checked_rows, count(*) FILTER (copies > 1) AS repeated_keys,
       checked_rows - count(copies) AS surplus_rows, repeated_keys = 0 AS passed
FROM unnest(['events_flat', 'dw_fecha', 'dw_usuario', 'dw_dispositivo', 'dw_categoria', 'dw_pagina']) rules (tabla)
LEFT JOIN keys k (tabla, copies) USING (tabla)
GROUP BY tabla
