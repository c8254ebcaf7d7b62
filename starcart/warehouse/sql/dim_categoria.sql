-- Surrogate keys may be given out in any order; these follow the natural key.
SELECT row_number() OVER (ORDER BY item_category) AS id, item_category AS nombre
FROM ${keyed_items}
WHERE item_category <> ''
GROUP BY item_category
