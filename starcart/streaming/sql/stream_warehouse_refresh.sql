WITH links (tabla, with_product, with_sale) AS (
    SELECT 'fact_ventas', count(sku), NULL FROM ${fact_ventas}
    UNION ALL
    SELECT 'fact_eventos', count(producto_activo_desde), count(link_kind) FROM ${fact_eventos}
)
SELECT * FROM ${build_warehouse} LEFT JOIN links USING (tabla)
