-- Both facts of known users, stacked.
SELECT f.*, u.pais
FROM (
    SELECT usuario_id, fecha_id, true AS is_event, false AS is_purchase FROM dw_eventos
    UNION ALL
    SELECT usuario_id, fecha_id, false, transaccion_exitosa FROM dw_ventas
) f
JOIN dw_usuario u ON u.id = f.usuario_id
