dolar_oficial, dolar_paralelo, brecha_dolar_oficial_paralelo, base_monetaria,
reservas_internacionales, base_monetaria_dividida_reservas, circulacion_monetaria, depositos,
cuentas_corrientes, tasa_adelantos_cuenta_corriente, cajas_ahorro, plazos_fijos,
tasa_depositos_30_dias, prestamos, tasa_prestamos_personales, porc_prestamos_vs_depositos,
merval, merval_usd
