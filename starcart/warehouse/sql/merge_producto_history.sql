-- New rows may get any ids above the stored ones; these follow the natural key.
WITH heads AS (
    SELECT * FROM dw_producto
    QUALIFY row_number() OVER (PARTITION BY sku ORDER BY producto_activo_desde DESC, id DESC) = 1
), starts AS (
    SELECT s.*, h.id AS head_id
    FROM ${price_sightings} s
    LEFT JOIN heads h ON h.sku = s.sku
    WHERE s.sku IS NOT NULL AND (h.id IS NULL OR s.event_timestamp > epoch_us(h.producto_activo_desde))
    QUALIFY s.price IS DISTINCT FROM
            coalesce(lag(s.price) OVER (PARTITION BY s.sku ORDER BY s.event_timestamp), h.precio)
), endings AS (
    SELECT head_id AS id, min(event_timestamp) - 1 AS ending FROM starts GROUP BY head_id
)
SELECT id, id AS stored_id, sku, nombre, precio,
       make_timestamp(epoch_us(producto_activo_desde)) AS producto_activo_desde,
       make_timestamp(coalesce(ending, epoch_us(producto_activo_hasta))) AS producto_activo_hasta,
       is_current AND ending IS NULL AS is_current, flag_cambio_precio
FROM dw_producto LEFT JOIN endings USING (id)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dw_producto) + row_number() OVER (ORDER BY sku, event_timestamp),
       NULL, sku, item_name, price, make_timestamp(event_timestamp),
       make_timestamp(lead(event_timestamp) OVER history - 1), lead(event_timestamp) OVER history IS NULL,
       head_id IS NOT NULL OR row_number() OVER history > 1
FROM starts
WINDOW history AS (PARTITION BY sku ORDER BY event_timestamp)
