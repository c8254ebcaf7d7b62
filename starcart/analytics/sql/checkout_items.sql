-- The checkout rows, with the user once more as `buyer` or as `quitter`.
SELECT dispositivo_id, fecha_id, usuario_id,
       if(venta_id IS NULL, NULL, usuario_id) AS buyer, if(venta_id IS NULL, usuario_id, NULL) AS quitter
FROM dw_eventos
WHERE tipo = 'begin_checkout'
