WITH buyers AS (
    SELECT DISTINCT user_pseudo_id AS buyer FROM ${keyed_items}
    WHERE event_name = 'purchase' AND orden_id IS NOT NULL
)
SELECT nullif(e.source, '') AS source, count(DISTINCT user_pseudo_id) AS usuarios_visitantes,
       count(DISTINCT buyer) FILTER (e.source <> '') AS usuarios_compradores,
       round(10000 * usuarios_compradores / usuarios_visitantes) / 100 AS conversion_rate_pct
FROM events_flat e LEFT JOIN buyers ON buyer = user_pseudo_id
WHERE user_pseudo_id IS NOT NULL
GROUP BY 1
