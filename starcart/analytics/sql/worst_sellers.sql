SELECT * FROM ${units_sold} ORDER BY total_vendido NULLS LAST, producto_id LIMIT 50
