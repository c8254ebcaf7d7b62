SELECT item_id AS sku, event_timestamp, price, item_name, item_category, item_brand
FROM ${keyed_items}
WHERE price IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY item_id, event_timestamp ORDER BY price, item_name, item_category, item_brand
) = 1
