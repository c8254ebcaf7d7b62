-- Surrogate keys may be given out in any order; these follow the natural key.
SELECT row_number() OVER (ORDER BY url) AS id, url, nombre FROM ${page_titles}
