WITH versions AS (
    SELECT *, epoch_us(producto_activo_desde) AS starts, epoch_us(producto_activo_hasta) AS ends,
           coalesce(if(sku IS NULL, NULL, lead(starts) OVER (PARTITION BY sku ORDER BY starts, id) - 1), ends)
               AS new_end
    FROM dw_producto
)
SELECT id, sku, precio, make_timestamp(starts) AS producto_activo_desde,
       make_timestamp(new_end) AS producto_activo_hasta, if(sku IS NULL, v.is_current, new_end IS NULL) AS is_current,
       sku IS NOT NULL AND (new_end IS DISTINCT FROM ends OR v.is_current <> (new_end IS NULL)) AS repaired
FROM versions v
