SELECT fecha, categoria_nombre, count(*) AS line_count, coalesce(sum(cantidad), 0)::BIGINT AS units,
       coalesce(sum(monto), 0)::DECIMAL(28, 2) AS revenue
FROM ${categorised_sales} LEFT JOIN dw_fecha ON id = fecha_id
GROUP BY ALL
