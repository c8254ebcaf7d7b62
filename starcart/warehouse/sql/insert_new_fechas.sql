SELECT *, false AS is_new FROM dw_fecha
UNION ALL
SELECT *, true FROM ${dim_fecha} ANTI JOIN dw_fecha USING (fecha)
