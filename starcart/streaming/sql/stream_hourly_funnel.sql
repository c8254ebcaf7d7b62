SELECT date_trunc('hour', make_timestamp(event_timestamp)) AS hour_start,
       nullif(device.category, '') AS device_category,
       count(*) FILTER (event_name = 'view_item') AS views,
       count(*) FILTER (event_name = 'add_to_cart') AS carts,
       count(*) FILTER (event_name = 'begin_checkout') AS checkouts,
       count(*) FILTER (event_name = 'purchase') AS purchases,
       coalesce(sum(ecommerce.purchase_revenue) FILTER (event_name = 'purchase'), 0) AS revenue
FROM raw_events
WHERE event_name IN ('view_item', 'add_to_cart', 'begin_checkout', 'purchase')
GROUP BY ALL
