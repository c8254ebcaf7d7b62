WITH versions AS (
    SELECT p.id, p.sku, p.precio, p.producto_activo_desde,
           count(*) FILTER (e.tipo = 'view_item') AS views, count(*) FILTER (e.tipo = 'purchase') AS purchases
    FROM dw_producto p LEFT JOIN dw_eventos e ON e.producto_id = p.id
    WHERE p.sku IS NOT NULL
    GROUP BY ALL
)
SELECT id AS producto_id, sku, precio, lag(precio) OVER history AS previous_precio,
       CASE WHEN previous_precio > 0
            THEN round(1000000 * (precio::DECIMAL(28, 2) - previous_precio)
                       / (100 * previous_precio::DECIMAL(28, 2))) / 100
       END AS change_pct,
       views, purchases, lag(views) OVER history AS previous_views,
       lag(purchases) OVER history AS previous_purchases, purchases / nullif(views, 0) AS buy_rate,
       previous_purchases / nullif(previous_views, 0) AS previous_buy_rate
FROM versions
WINDOW history AS (PARTITION BY sku ORDER BY producto_activo_desde, id)
QUALIFY precio <> previous_precio
