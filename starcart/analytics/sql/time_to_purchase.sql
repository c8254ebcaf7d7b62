WITH items AS MATERIALIZED ${keyed_items}, delays AS (
    SELECT i.event_name, (s.event_timestamp - i.event_timestamp) / 3600000000 AS hours,
           ((SELECT max(event_timestamp) FROM events_flat) - i.event_timestamp) / 3600000000 AS age
    FROM items i
    ASOF LEFT JOIN (SELECT * FROM items WHERE event_name = 'purchase' AND orden_id IS NOT NULL) s
      ON s.user_pseudo_id = i.user_pseudo_id AND s.item_id = i.item_id AND i.event_timestamp <= s.event_timestamp
    WHERE i.event_name <> 'purchase' AND i.user_pseudo_id IS NOT NULL AND i.item_id IS NOT NULL
)
SELECT event_name, within_hours, count(*) AS items, count(*) FILTER (hours <= within_hours) AS bought,
       round(10000 * bought / count(*)) / 100 AS bought_pct,
       count(*) FILTER (age >= within_hours) AS mature_items,
       count(*) FILTER (age >= within_hours AND hours <= within_hours) AS mature_bought,
       round(10000 * mature_bought / nullif(mature_items, 0)) / 100 AS mature_bought_pct
FROM delays, unnest([1, 24, 72, 168, 720]) limits (within_hours)
GROUP BY event_name, within_hours
