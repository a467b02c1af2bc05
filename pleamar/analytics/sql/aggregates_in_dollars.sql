WITH $finite, $run_values
SELECT a.feed_id, a.serie, a.fecha, a.valor, r.fecha AS rate_fecha, r.valor AS rate,
    a.valor / r.valor AS valor_usd
FROM latest a
ASOF LEFT JOIN (SELECT * FROM latest WHERE serie = 'dolar_oficial' AND valor > 0) r
    ON r.feed_id = a.feed_id AND r.fecha <= a.fecha
WHERE a.serie IN ('base_monetaria', 'circulacion_monetaria', 'depositos', 'cuentas_corrientes',
                  'cajas_ahorro', 'plazos_fijos', 'prestamos')
