SELECT event_timestamp, event_name, user_pseudo_id, item_position,
       item_id, item_name, item_brand, item_category, price, quantity, item_revenue
FROM ${keyed_items}
