WITH sessions AS (
    SELECT min(event_timestamp) FILTER (event_name = 'view_item') AS viewed,
           list(event_timestamp) FILTER (event_name = 'add_to_cart') AS carts,
           list(event_timestamp) FILTER (event_name = 'begin_checkout') AS checkouts,
           list(event_timestamp) FILTER (event_name = 'purchase') AS purchases
    FROM events_flat
    WHERE user_pseudo_id <> '' AND ga_session_id <> ''
    GROUP BY user_pseudo_id, ga_session_id
), carted AS (SELECT *, list_min([t FOR t IN carts IF t >= viewed]) AS added FROM sessions
), checked AS (SELECT *, list_min([t FOR t IN checkouts IF t >= added]) AS began FROM carted
), paid AS (SELECT *, list_min([t FOR t IN purchases IF t >= began]) AS bought FROM checked
), steps AS (
    SELECT unnest([1, 2, 3, 4]) AS step,
           unnest(['view_item', 'add_to_cart', 'begin_checkout', 'purchase']) AS event_name,
           unnest([count(viewed), count(added), count(began), count(bought)]) AS sessions
    FROM paid
)
SELECT *, round(10000 * sessions / nullif(max(sessions) OVER (), 0)) / 100 AS pct_of_first,
       round(10000 * sessions / nullif(lag(sessions) OVER (ORDER BY step), 0)) / 100 AS pct_of_previous
FROM steps
