-- New rows may get any ids above the stored ones; these follow the natural key.
SELECT id, id AS stored_id, user_key, ciudad, provincia, pais, region, tipo FROM dw_usuario
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM dw_usuario) + row_number() OVER (ORDER BY user_key), NULL,
       * EXCLUDE (id)
FROM ${dim_usuario} ANTI JOIN dw_usuario USING (user_key)
