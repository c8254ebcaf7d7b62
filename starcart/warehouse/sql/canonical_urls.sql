-- Every address that the flat events name, with its canonical spelling.
WITH addresses AS (
    SELECT DISTINCT unnest([page_location, page_referrer]) AS address FROM events_flat
), paths AS (
    SELECT address, regexp_extract(address, '^(?:https?://(?:www\.)?)?([^?]*)', 1) AS path
    FROM addresses
    WHERE address <> ''
)
SELECT address,
       lower(CASE WHEN strpos(path, '\') BETWEEN 1 AND length(path) - 1 THEN split_part(path, '\', 1)
                  ELSE rtrim(path, '/') END) AS url
FROM paths
