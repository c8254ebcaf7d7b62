-- Every ordered pair of SKUs that share a basket, with the baskets of both and of each.
WITH baskets AS (SELECT *, count(*) OVER (PARTITION BY sku) AS total FROM ${sku_baskets})
SELECT x.sku AS a, y.sku AS b, x.total AS a_baskets, y.total AS b_baskets, count(*) AS together
FROM baskets x JOIN baskets y USING (orden_id)
WHERE x.sku <> y.sku
GROUP BY ALL
