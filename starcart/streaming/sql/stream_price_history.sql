WITH starts AS (
    SELECT item.item_id AS sku, event_timestamp, min(TRY_CAST(item.price AS DECIMAL(18, 2))) AS precio
    FROM (SELECT event_timestamp, unnest(items) AS item FROM raw_events)
    GROUP BY sku, event_timestamp
    HAVING sku IS NOT NULL AND precio IS NOT NULL
    QUALIFY precio IS DISTINCT FROM lag(precio) OVER (PARTITION BY sku ORDER BY event_timestamp)
)
SELECT sku, precio, make_timestamp(event_timestamp) AS producto_activo_desde,
       make_timestamp(lead(event_timestamp) OVER history - 1) AS producto_activo_hasta,
       lead(event_timestamp) OVER history IS NULL AS is_current,
       row_number() OVER history > 1 AS flag_cambio_precio
FROM starts
WINDOW history AS (PARTITION BY sku ORDER BY event_timestamp)
