SELECT url, coalesce(seen.nombre, old.nombre) AS nombre, coalesce(event_count, 0) AS event_count,
       old.id AS stored_id
FROM dw_pagina old
FULL JOIN ${page_titles} seen USING (url)
