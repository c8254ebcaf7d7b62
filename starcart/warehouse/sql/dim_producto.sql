-- Surrogate keys may be given out in any order; these follow the natural key.
WITH starts AS (
    SELECT * FROM ${price_sightings}
    QUALIFY price IS DISTINCT FROM lag(price) OVER (PARTITION BY sku ORDER BY event_timestamp)
)
SELECT row_number() OVER (ORDER BY sku, event_timestamp) AS id, sku, item_name AS nombre,
       item_brand AS descripcion, nullif(item_category, '') AS categoria_nombre, price AS precio,
       make_timestamp(event_timestamp) AS producto_activo_desde,
       make_timestamp(lead(event_timestamp) OVER history - 1) AS producto_activo_hasta,
       lead(event_timestamp) OVER history IS NULL AS is_current,
       row_number() OVER history > 1 AS flag_cambio_precio
FROM starts
WINDOW history AS (PARTITION BY sku ORDER BY event_timestamp)
