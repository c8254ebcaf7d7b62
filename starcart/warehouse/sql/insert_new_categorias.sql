-- New rows may get any ids above the stored ones; these follow the natural key.
SELECT id, id AS stored_id, nombre, descripcion FROM dw_categoria
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dw_categoria) + row_number() OVER (ORDER BY nombre), NULL,
       nombre, NULL
FROM ${dim_categoria} ANTI JOIN dw_categoria USING (nombre)
