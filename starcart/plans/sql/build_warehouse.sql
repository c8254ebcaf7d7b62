SELECT 'dim_fecha' AS tabla, count(*) AS row_count FROM ${dim_fecha}
UNION ALL SELECT 'dim_usuario', count(*) FROM ${dim_usuario}
UNION ALL SELECT 'dim_dispositivo', count(*) FROM ${dim_dispositivo}
UNION ALL SELECT 'dim_categoria', count(*) FROM ${dim_categoria}
UNION ALL SELECT 'dim_producto', count(*) FROM ${dim_producto}
UNION ALL SELECT 'dim_pagina', count(*) FROM ${dim_pagina}
UNION ALL SELECT 'fact_ventas', count(*) FROM ${fact_ventas}
UNION ALL SELECT 'fact_eventos', count(*) FROM ${fact_eventos}
