WITH purchases AS (
    SELECT user_pseudo_id, event_timestamp, coalesce(max(ecommerce_purchase_revenue), 0) AS revenue
    FROM events_flat
    WHERE event_name = 'purchase' AND user_pseudo_id IS NOT NULL
    GROUP BY ALL
), credited AS (
    SELECT p.*, coalesce(first(t.source ORDER BY t.event_timestamp DESC, t.source), '(direct)') AS source
    FROM purchases p
    LEFT JOIN events_flat t ON t.user_pseudo_id = p.user_pseudo_id
     AND t.event_name = 'session_start' AND t.source NOT IN ('', '(direct)')
     AND p.event_timestamp - t.event_timestamp BETWEEN 0 AND 168 * 3600000000
    GROUP BY ALL
)
SELECT source, count(*) AS purchases, count(DISTINCT user_pseudo_id) AS buyers, sum(revenue) AS revenue
FROM credited
GROUP BY source
