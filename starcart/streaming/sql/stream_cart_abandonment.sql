WITH touches AS (
    SELECT DISTINCT user_pseudo_id, item.item_id, event_timestamp, event_name
    FROM (SELECT *, unnest(items) AS item FROM raw_events)
    WHERE user_pseudo_id IS NOT NULL AND item.item_id IS NOT NULL
)
SELECT a.user_pseudo_id, a.item_id, a.event_timestamp AS cart_timestamp,
       min(p.event_timestamp) AS purchase_timestamp,
       CASE WHEN purchase_timestamp IS NOT NULL THEN 'bought'
            WHEN (SELECT max(event_timestamp) FROM raw_events) - a.event_timestamp > 168 * 3600000000
            THEN 'abandoned' ELSE 'open' END AS status
FROM touches a
LEFT JOIN touches p ON p.event_name = 'purchase' AND p.user_pseudo_id = a.user_pseudo_id
 AND p.item_id = a.item_id AND p.event_timestamp - a.event_timestamp BETWEEN 0 AND 168 * 3600000000
WHERE a.event_name = 'add_to_cart'
GROUP BY a.user_pseudo_id, a.item_id, a.event_timestamp
