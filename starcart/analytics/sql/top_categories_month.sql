SELECT anio, mes, categoria_id, categoria_nombre, sum(cantidad)::BIGINT AS total_items_vendidos,
       sum(monto)::DECIMAL(28, 2) AS total_monto_vendido,
       rank() OVER (PARTITION BY mes ORDER BY sum(monto) DESC NULLS FIRST) AS rank_num,
       round(1000000 * sum(monto) / nullif(100 * sum(sum(monto)) OVER (PARTITION BY mes), 0)) / 100
           AS porcentaje_del_total
FROM ${categorised_sales} JOIN dw_fecha ON id = fecha_id
WHERE categoria_id IS NOT NULL
GROUP BY anio, mes, categoria_id, categoria_nombre
QUALIFY rank_num <= 5
