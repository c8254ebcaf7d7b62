SELECT this.anio, this.semana, this.usuarios_checkout - last.usuarios_checkout AS delta_checkout,
       this.usuarios_con_compra - last.usuarios_con_compra AS delta_compra,
       this.usuarios_abandono - last.usuarios_abandono AS delta_abandono,
       round(this.abandono_pct - last.abandono_pct, 2) AS delta_abandono_pct
FROM ${abandonment_by_week} this
ASOF LEFT JOIN ${abandonment_by_week} last ON 100 * this.anio + this.semana > 100 * last.anio + last.semana
