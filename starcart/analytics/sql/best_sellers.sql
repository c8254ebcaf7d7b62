SELECT * FROM ${units_sold} ORDER BY total_vendido DESC NULLS FIRST, producto_id LIMIT 50
