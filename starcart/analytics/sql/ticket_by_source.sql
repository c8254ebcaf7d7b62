SELECT source, round(100 * sum(ticket) / count(ticket)) / 100 AS ticket_promedio
FROM (
    SELECT orden_id, sum(coalesce(item_revenue, price)) AS ticket
    FROM ${keyed_items}
    WHERE event_name = 'purchase'
    GROUP BY orden_id
)
JOIN (SELECT DISTINCT orden_id, nullif(source, '') AS source FROM ${keyed_events}) USING (orden_id)
GROUP BY source
