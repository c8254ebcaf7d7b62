-- New rows may get any ids above the stored ones; these follow the natural key.
SELECT coalesce(old.id, (SELECT coalesce(max(id), 0) FROM dw_pagina)
                        + row_number() OVER (PARTITION BY old.id ORDER BY url)) AS id,
       old.id AS stored_id, url, coalesce(seen.nombre, old.nombre) AS nombre,
       CASE WHEN old.id IS NULL THEN 'inserted'
            WHEN seen.nombre IS NULL OR seen.nombre = old.nombre THEN 'unchanged'
            ELSE 'updated' END AS outcome
FROM dw_pagina old
FULL JOIN ${page_titles} seen USING (url)
