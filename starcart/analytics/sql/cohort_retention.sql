WITH sales AS (
    SELECT usuario_id, monto, fecha,
           date_trunc('month', min(fecha) OVER (PARTITION BY usuario_id))::DATE AS cohort_month
    FROM dw_ventas JOIN dw_fecha ON id = fecha_id
    WHERE transaccion_exitosa AND usuario_id IS NOT NULL
), cohorts AS (
    SELECT cohort_month, count(DISTINCT usuario_id) AS cohort_size FROM sales GROUP BY cohort_month
)
SELECT cohort_month, date_diff('month', cohort_month, fecha)::INT AS month_offset, cohort_size,
       count(DISTINCT usuario_id) AS active_buyers,
       round(10000 * active_buyers / cohort_size) / 100 AS retention_pct,
       coalesce(sum(monto), 0)::DECIMAL(28, 2) AS revenue
FROM sales JOIN cohorts USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
