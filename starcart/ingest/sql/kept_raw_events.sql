SELECT * FROM raw_events
WHERE event_name IN ('first_visit', 'session_start', 'view_item', 'add_to_cart', 'begin_checkout', 'purchase')
