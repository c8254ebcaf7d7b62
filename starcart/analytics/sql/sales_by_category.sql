SELECT categoria_id, categoria_nombre, sum(cantidad)::BIGINT AS total_items_vendidos,
       sum(monto)::DECIMAL(28, 2) AS total_monto_vendido
FROM ${categorised_sales}
WHERE categoria_id IS NOT NULL
GROUP BY ALL
