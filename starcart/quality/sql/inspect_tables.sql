SELECT row_number() OVER (ORDER BY usuario_id DESC NULLS FIRST, evento_id) AS line_number,
       evento_id, venta_id, usuario_id, tipo
FROM dw_eventos
