WITH orders AS (
    SELECT orden_id, count(*) AS purchase_events,
           max(TRY_CAST(value AS DECIMAL(18, 2)))::DECIMAL(28, 2) AS reported_value
    FROM ${keyed_events}
    WHERE event_name = 'purchase' AND orden_id IS NOT NULL
    GROUP BY orden_id
), lines AS (
    SELECT orden_id, count(*) AS n, sum(coalesce(item_revenue, price)) AS total
    FROM ${keyed_items}
    WHERE event_name = 'purchase'
    GROUP BY orden_id
)
SELECT orden_id, purchase_events, coalesce(n, 0) AS line_count, coalesce(total, 0)::DECIMAL(28, 2) AS line_total,
       reported_value, (line_total - reported_value)::DECIMAL(28, 2) AS difference
FROM orders LEFT JOIN lines USING (orden_id)
WHERE difference IS DISTINCT FROM 0
