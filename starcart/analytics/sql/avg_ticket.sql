SELECT sum(monto) / count(DISTINCT orden_id) AS ticket_promedio FROM dw_ventas WHERE monto IS NOT NULL
