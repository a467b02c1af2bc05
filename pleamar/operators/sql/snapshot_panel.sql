-- Each run's complete rows: every series joined to the others on the date.
offers AS (SELECT DISTINCT feed_id, run_id, fecha, valor, serie FROM known),
snapshot_panel AS MATERIALIZED (
    SELECT * FROM (SELECT DISTINCT feed_id, run_id, fecha FROM offers)
    JOIN (SELECT feed_id, run_id, fecha, valor AS dolar_oficial FROM offers
          WHERE serie = 'dolar_oficial') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS dolar_paralelo FROM offers
          WHERE serie = 'dolar_paralelo') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS brecha_dolar_oficial_paralelo FROM offers
          WHERE serie = 'brecha_dolar_oficial_paralelo') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS base_monetaria FROM offers
          WHERE serie = 'base_monetaria') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS reservas_internacionales FROM offers
          WHERE serie = 'reservas_internacionales') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS base_monetaria_dividida_reservas FROM offers
          WHERE serie = 'base_monetaria_dividida_reservas') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS circulacion_monetaria FROM offers
          WHERE serie = 'circulacion_monetaria') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS depositos FROM offers
          WHERE serie = 'depositos') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS cuentas_corrientes FROM offers
          WHERE serie = 'cuentas_corrientes') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS tasa_adelantos_cuenta_corriente FROM offers
          WHERE serie = 'tasa_adelantos_cuenta_corriente') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS cajas_ahorro FROM offers
          WHERE serie = 'cajas_ahorro') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS plazos_fijos FROM offers
          WHERE serie = 'plazos_fijos') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS tasa_depositos_30_dias FROM offers
          WHERE serie = 'tasa_depositos_30_dias') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS prestamos FROM offers
          WHERE serie = 'prestamos') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS tasa_prestamos_personales FROM offers
          WHERE serie = 'tasa_prestamos_personales') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS porc_prestamos_vs_depositos FROM offers
          WHERE serie = 'porc_prestamos_vs_depositos') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS merval FROM offers
          WHERE serie = 'merval') USING (feed_id, run_id, fecha)
    JOIN (SELECT feed_id, run_id, fecha, valor AS merval_usd FROM offers
          WHERE serie = 'merval_usd') USING (feed_id, run_id, fecha)
)
