SELECT id, strptime(id::VARCHAR, '%Y%m%d')::DATE AS fecha,
       day(fecha)::INT AS dia, month(fecha)::INT AS mes, year(fecha)::INT AS anio, dia AS dia_mes,
       dayofweek(fecha)::INT AS dia_semana, weekofyear(fecha)::INT AS semana_anio, mes AS mes_numero,
       CASE WHEN mes <= 4 THEN 1 WHEN mes <= 8 THEN 2 ELSE 3 END AS numero_cuatrimestre,
       isodow(fecha) > 5 AS fin_de_semana
FROM (SELECT DISTINCT fecha_id AS id FROM ${keyed_events} WHERE fecha_id IS NOT NULL)
