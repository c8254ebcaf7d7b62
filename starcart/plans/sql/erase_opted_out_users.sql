WITH keys AS (
    SELECT user_pseudo_id FROM raw_events WHERE device.is_limited_ad_tracking = 'Yes'
    UNION SELECT user_pseudo_id FROM events_flat WHERE device_is_limited_ad_tracking = 'Yes'
), ids AS (
    SELECT id FROM dw_usuario WHERE user_key IN (FROM keys)
), sales AS (
    SELECT venta_id FROM dw_ventas WHERE usuario_id IN (FROM ids)
), fates (tabla, who, erased, unlinked) AS (
    SELECT 'raw_events', user_pseudo_id, (user_pseudo_id IN (FROM keys)) IS TRUE, false FROM raw_events
    UNION ALL SELECT 'events_flat', user_pseudo_id, (user_pseudo_id IN (FROM keys)) IS TRUE, false FROM events_flat
    UNION ALL SELECT 'dw_usuario', user_key, (user_key IN (FROM keys)) IS TRUE, false FROM dw_usuario
    UNION ALL SELECT 'dw_ventas', usuario_id::VARCHAR, (usuario_id IN (FROM ids)) IS TRUE, false FROM dw_ventas
    UNION ALL SELECT 'dw_eventos', usuario_id::VARCHAR, (usuario_id IN (FROM ids)) IS TRUE, venta_id IN (FROM sales)
    FROM dw_eventos
)
SELECT tabla, count(erased) AS rows_before, count(*) FILTER (erased) AS rows_erased,
       count(*) FILTER (unlinked AND NOT erased) AS links_cleared, count(*) FILTER (NOT erased) AS rows_after,
       count(DISTINCT who) FILTER (NOT erased) AS users_after
FROM unnest(['raw_events', 'events_flat', 'dw_usuario', 'dw_ventas', 'dw_eventos']) tables (tabla)
LEFT JOIN fates USING (tabla)
GROUP BY tabla
