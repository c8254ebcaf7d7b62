SELECT user_pseudo_id, event_timestamp, event_name, item_position, item_id, next_sale.*
FROM ${linked_items}
