SELECT * FROM (VALUES
    ('dim_fecha', (SELECT count(*) FROM dw_fecha)),
    ('dim_usuario', (SELECT count(*) FROM dw_usuario)),
    ('dim_dispositivo', (SELECT count(*) FROM dw_dispositivo)),
    ('dim_categoria', (SELECT count(*) FROM dw_categoria)),
    ('dim_producto', (SELECT count(*) FROM dw_producto)),
    ('dim_pagina', (SELECT count(*) FROM dw_pagina)),
    ('fact_ventas', (SELECT count(*) FROM dw_ventas)),
    ('fact_eventos', (SELECT count(*) FROM dw_eventos))
) AS counts (tabla, row_count)
