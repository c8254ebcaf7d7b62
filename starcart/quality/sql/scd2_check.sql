WITH versions AS (
    SELECT sku, is_current, epoch_us(producto_activo_desde) AS starts, epoch_us(producto_activo_hasta) AS ends,
           lead(starts) OVER (PARTITION BY sku ORDER BY starts, id) AS next_starts
    FROM dw_producto
    WHERE sku IS NOT NULL
)
SELECT sku, count(*) AS versions, count(*) - count(ends) AS open_versions,
       count(*) - count(DISTINCT starts) AS repeated_starts,
       count(next_starts) FILTER (ends IS NULL OR ends >= next_starts) AS overlap_count,
       count(*) FILTER (next_starts - ends > 1) AS gap_count,
       count(*) FILTER (is_current <> (ends IS NULL)) AS wrong_flags
FROM versions
GROUP BY sku
HAVING open_versions > 1 OR repeated_starts + overlap_count + gap_count + wrong_flags > 0
