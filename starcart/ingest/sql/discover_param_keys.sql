WITH entries AS (
    SELECT event, unnest(event_params) AS entry, generate_subscripts(event_params, 1) AS place
    FROM (SELECT row_number() OVER () AS event, event_params FROM raw_events)
), counted AS (
    SELECT entry.key AS param_key, count(*) OVER (PARTITION BY event, entry.key) AS times,
           CASE WHEN entry.value.string_value IS NOT NULL THEN 'string'
                WHEN entry.value.int_value IS NOT NULL THEN 'int'
                WHEN entry.value.float_value IS NOT NULL THEN 'float'
                WHEN entry.value.double_value IS NOT NULL THEN 'double' END AS kind
    FROM entries
    WHERE entry.key IS NOT NULL
    QUALIFY place = max(place) OVER (PARTITION BY event, entry.key)
)
SELECT param_key, regexp_replace(param_key, '[ ./:()-]', '_', 'g') AS column_name,
       count(*) AS event_count, count(*) FILTER (times > 1) AS repeated_count,
       count(*) FILTER (kind = 'string') AS string_count, count(*) FILTER (kind = 'int') AS int_count,
       count(*) FILTER (kind = 'float') AS float_count, count(*) FILTER (kind = 'double') AS double_count,
       count(*) FILTER (kind IS NULL) AS empty_count
FROM counted
GROUP BY param_key
