WITH volumes AS (
    SELECT fecha, count(*) AS events FROM dw_eventos JOIN dw_fecha ON id = fecha_id GROUP BY fecha
), days AS (
    SELECT day AS fecha, (SELECT coalesce(max(events), 0) FROM volumes WHERE fecha = day) AS event_count,
           (SELECT median(events) FROM volumes WHERE day - fecha IN (7, 14, 21, 28)) AS usual_count
    FROM (SELECT unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS day FROM dw_fecha)
)
SELECT *, CASE WHEN event_count = 0 THEN 'missing' WHEN event_count < usual_count / 2 THEN 'low'
               WHEN event_count > usual_count * 2 THEN 'high' ELSE 'ok' END AS status
FROM days
