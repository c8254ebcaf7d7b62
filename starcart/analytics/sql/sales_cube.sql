SELECT grouping(month_start, categoria, pais, dispositivo)::INT AS rolled_up,
       month_start, categoria, pais, dispositivo, count(*) AS line_count,
       count(DISTINCT orden_id) AS order_count, count(DISTINCT usuario_id) AS buyer_count,
       coalesce(sum(cantidad), 0)::BIGINT AS units, coalesce(sum(monto), 0)::DECIMAL(28, 2) AS revenue
FROM (
    SELECT v.*, date_trunc('month', f.fecha)::DATE AS month_start, v.categoria_nombre AS categoria,
           u.pais, d.tipo AS dispositivo
    FROM ${categorised_sales} v
    LEFT JOIN dw_fecha f ON f.id = v.fecha_id
    LEFT JOIN dw_usuario u ON u.id = v.usuario_id
    LEFT JOIN dw_dispositivo d ON d.id = v.dispositivo_id
)
GROUP BY CUBE (month_start, categoria, pais, dispositivo)
HAVING line_count > 0
