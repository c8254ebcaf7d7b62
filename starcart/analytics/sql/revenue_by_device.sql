SELECT tipo AS dispositivo, count(DISTINCT usuario_id) AS usuarios, sum(monto)::DECIMAL(28, 2) AS revenue_total,
       round(1000000 * revenue_total / nullif(100 * sum(revenue_total) OVER (), 0)) / 100 AS pct_revenue
FROM dw_ventas JOIN dw_dispositivo ON id = dispositivo_id
GROUP BY tipo
