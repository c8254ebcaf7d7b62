-- Surrogate keys may be given out in any order; these follow the natural key.
SELECT row_number() OVER (ORDER BY user_key) AS id, *
FROM (
    SELECT DISTINCT ON (user_pseudo_id) user_pseudo_id AS user_key,
           nullif(geo_city, '') AS ciudad, nullif(geo_region, '') AS provincia,
           nullif(geo_country, '') AS pais, nullif(geo_sub_continent, '') AS region, 'anon' AS tipo
    FROM events_flat
    WHERE user_pseudo_id IS NOT NULL
    ORDER BY event_timestamp, ciudad, provincia, pais, region
)
