WITH RECURSIVE baskets AS MATERIALIZED ${sku_baskets}, subsets AS (
    SELECT orden_id, [sku] AS members FROM baskets
    UNION ALL
    SELECT orden_id, list_append(members, sku)
    FROM subsets JOIN baskets USING (orden_id)
    WHERE sku > members[-1] AND len(members) < 4
)
SELECT array_to_string(members, ',') AS skus, len(members)::INT AS set_size, count(*) AS order_count
FROM subsets
WHERE len(members) > 1
GROUP BY members
HAVING count(*) >= 3 AND 5000 * count(*) >= (SELECT count(DISTINCT orden_id) FROM baskets)
