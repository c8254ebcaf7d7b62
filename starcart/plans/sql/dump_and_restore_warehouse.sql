WITH documents (tabla, document) AS (
    SELECT 'dw_fecha', to_json(t) FROM dw_fecha t
    UNION ALL SELECT 'dw_usuario', to_json(t) FROM dw_usuario t
    UNION ALL SELECT 'dw_dispositivo', to_json(t) FROM dw_dispositivo t
    UNION ALL SELECT 'dw_categoria', to_json(t) FROM dw_categoria t
    UNION ALL SELECT 'dw_producto', to_json(t) FROM dw_producto t
    UNION ALL SELECT 'dw_pagina', to_json(t) FROM dw_pagina t
    UNION ALL SELECT 'dw_ventas', to_json(t) FROM dw_ventas t
    UNION ALL SELECT 'dw_eventos', to_json(t) FROM dw_eventos t
), columns (tabla, columna, kind) AS (
    SELECT 'dw_fecha', column_name, column_type FROM (DESCRIBE dw_fecha)
    UNION ALL SELECT 'dw_usuario', column_name, column_type FROM (DESCRIBE dw_usuario)
    UNION ALL SELECT 'dw_dispositivo', column_name, column_type FROM (DESCRIBE dw_dispositivo)
    UNION ALL SELECT 'dw_categoria', column_name, column_type FROM (DESCRIBE dw_categoria)
    UNION ALL SELECT 'dw_producto', column_name, column_type FROM (DESCRIBE dw_producto)
    UNION ALL SELECT 'dw_pagina', column_name, column_type FROM (DESCRIBE dw_pagina)
    UNION ALL SELECT 'dw_ventas', column_name, column_type FROM (DESCRIBE dw_ventas)
    UNION ALL SELECT 'dw_eventos', column_name, column_type FROM (DESCRIBE dw_eventos)
), cells AS (
    SELECT tabla, member.key AS columna, true AS present, member.value ->> '$' AS content
    FROM documents, json_each(document) AS member
)
SELECT tabla, columna, count(present) AS row_count, count(present) - count(content) AS null_count, orphan_rows,
       coalesce(sum(CASE
           WHEN kind = 'VARCHAR' THEN length(content)
           WHEN kind = 'BOOLEAN' THEN content::BOOLEAN::INT
           WHEN kind = 'DATE' THEN content::DATE - DATE '1970-01-01'
           WHEN kind LIKE 'TIMESTAMP%' THEN epoch_us(content::TIMESTAMP)
           ELSE content::DECIMAL(38, 2)
       END), 0)::DECIMAL(38, 2) AS total
FROM columns LEFT JOIN cells USING (tabla, columna) LEFT JOIN ${fk_check} USING (tabla, columna)
GROUP BY tabla, columna, orphan_rows
