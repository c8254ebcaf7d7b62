SELECT * EXCLUDE (ventas_totales) FROM (SELECT DISTINCT anio, mes FROM dw_fecha), ${conversion_by_country}
