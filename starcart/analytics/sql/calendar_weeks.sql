SELECT id, year(monday)::INT AS anio, weekofyear(monday)::INT AS semana
FROM (SELECT id, fecha - (isodow(fecha) - 1)::INT AS monday FROM dw_fecha)
