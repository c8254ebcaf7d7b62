-- Each stored device profile, once, as a struct.
SELECT DISTINCT struct_pack(tipo, sistema_operativo, navegador, canal, canal_nombre, brand, model, idioma)
       AS device
FROM dw_dispositivo
