SELECT a AS antecedent, b AS consequent, together, together / n AS support, together / a_baskets AS confidence,
       confidence / (b_baskets / n) AS lift
FROM ${sku_pairs}, (SELECT count(DISTINCT orden_id) AS n FROM ${sku_baskets})
WHERE together >= 3
