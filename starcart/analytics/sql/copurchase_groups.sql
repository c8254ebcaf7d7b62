WITH RECURSIVE links AS MATERIALIZED (
    SELECT a, b FROM ${sku_pairs} WHERE together >= 2 AND 50 * together >= a_baskets + b_baskets - together
), reachable AS (
    SELECT sku, sku AS origin FROM ${sku_baskets}
    UNION
    SELECT b, origin FROM reachable JOIN links ON a = sku WHERE origin < b
)
SELECT sku, min(origin) AS group_sku, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM reachable
GROUP BY sku
