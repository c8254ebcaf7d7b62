WITH built_in AS (
    SELECT column_name AS name
    FROM (DESCRIBE SELECT * EXCLUDE (event_params, user_ltv, device, geo, ecommerce) FROM raw_events)
    UNION
    SELECT column_name
    FROM (DESCRIBE SELECT COLUMNS('^(user_ltv|device|geo|ecommerce)_') FROM events_flat)
), parameters AS (
    SELECT DISTINCT regexp_replace(entry.key, '[ ./:()-]', '_', 'g') AS name
    FROM (SELECT unnest(event_params) AS entry FROM ${kept_raw_events})
    WHERE entry.key IS NOT NULL
), names AS (
    SELECT name FROM built_in
    UNION ALL
    SELECT if(name IN (SELECT name FROM built_in), name || '_', name) FROM parameters
)
SELECT (SELECT count(DISTINCT (user_pseudo_id, event_timestamp, event_name)) FILTER (user_pseudo_id IS NOT NULL)
               + count(*) FILTER (user_pseudo_id IS NULL)
        FROM ${kept_raw_events}) AS row_count,
       count(*)::INT AS column_count, string_agg(name, ',' ORDER BY name) AS column_names
FROM names
