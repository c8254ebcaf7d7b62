WITH names AS (
    SELECT regexp_replace(entry.key, '[ ./:()-]', '_', 'g') AS name
    FROM (SELECT unnest(event_params) AS entry FROM ${kept_raw_events})
    WHERE entry.key IS NOT NULL
    UNION
    SELECT column_name
    FROM (DESCRIBE SELECT * EXCLUDE (event_params, user_ltv, device, geo, ecommerce) FROM raw_events)
    UNION
    SELECT column_name
    FROM (DESCRIBE SELECT COLUMNS('^(user_ltv|device|geo|ecommerce)_') FROM events_flat)
)
SELECT (SELECT count(*) FROM ${kept_raw_events}) AS row_count, count(*)::INT AS column_count,
       string_agg(name, ',' ORDER BY name) AS column_names
FROM names
