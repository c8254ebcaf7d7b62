SELECT DISTINCT orden_id, sku FROM dw_ventas JOIN dw_producto ON id = producto_id WHERE sku IS NOT NULL
