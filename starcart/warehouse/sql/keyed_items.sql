-- One typed row per item, with all columns of its keyed event.
SELECT * EXCLUDE (item), item.item_id, item.item_name, item.item_brand, item.item_category,
       TRY_CAST(item.price AS DECIMAL(18, 2)) AS price,
       TRY_CAST(item.quantity AS DECIMAL(18, 2)) AS quantity,
       TRY_CAST(item.item_revenue AS DECIMAL(18, 2)) AS item_revenue
FROM (
    SELECT * EXCLUDE (j_items), generate_subscripts(j_items, 1)::INT AS item_position, unnest(j_items) AS item
    FROM ${keyed_events}
)
