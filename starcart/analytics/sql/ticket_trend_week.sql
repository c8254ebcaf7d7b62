-- Amounts are in cents until the last step.
WITH weeks AS (
    SELECT anio, semana,
           round(100 * sum(monto) / count(DISTINCT (orden_id, fecha_id)) FILTER (monto IS NOT NULL)) AS cents
    FROM dw_ventas JOIN ${calendar_weeks} ON id = fecha_id
    GROUP BY ALL
), trend AS (
    SELECT *, lag(cents) OVER (ORDER BY anio, semana) AS before,
           round(avg(cents) OVER (ORDER BY anio, semana ROWS 2 PRECEDING)) AS moving
    FROM weeks
)
SELECT anio, semana, cents / 100 AS ticket_promedio, before / 100 AS ticket_promedio_semana_anterior,
       moving / 100 AS media_movil_3_semanas, (cents - before) / 100 AS delta_semana_anterior,
       if(before > 0, round(10000 * (cents - before) / before) / 100, NULL) AS delta_porcentual_semana_anterior
FROM trend
