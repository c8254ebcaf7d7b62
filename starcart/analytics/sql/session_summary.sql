SELECT user_pseudo_id, ga_session_id, min(event_timestamp) AS first_timestamp,
       max(event_timestamp) AS last_timestamp, count(*) AS event_count,
       first(page_location ORDER BY event_timestamp, page_location) FILTER (page_location <> '') AS landing_page,
       first(source ORDER BY event_timestamp, source) FILTER (source <> '') AS source,
       coalesce(sum(TRY_CAST(regexp_extract(engagement_time_msec, '^\s*[+-]?[0-9]+\s*$') AS BIGINT)), 0)::BIGINT
           AS engagement_msec,
       count(*) FILTER (event_name = 'view_item') AS views, count(*) FILTER (event_name = 'add_to_cart') AS carts,
       bool_or(event_name = 'begin_checkout') AS checked_out, bool_or(event_name = 'purchase') AS purchased
FROM events_flat
WHERE user_pseudo_id <> '' AND ga_session_id <> ''
GROUP BY user_pseudo_id, ga_session_id
