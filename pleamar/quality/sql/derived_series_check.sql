WITH checks (feed_id, fecha, serie, stored, dividend, divisor, expected) AS (
    SELECT feed_id, fecha, 'brecha_dolar_oficial_paralelo', brecha_dolar_oficial_paralelo,
        dolar_paralelo, dolar_oficial, 100 * (dolar_paralelo / dolar_oficial - 1)
    FROM panel_target
    UNION ALL
    SELECT feed_id, fecha, 'base_monetaria_dividida_reservas', base_monetaria_dividida_reservas,
        base_monetaria, reservas_internacionales, base_monetaria / reservas_internacionales
    FROM panel_target
    UNION ALL
    SELECT feed_id, fecha, 'porc_prestamos_vs_depositos', porc_prestamos_vs_depositos,
        prestamos, depositos, 100 * prestamos / depositos
    FROM panel_target
    UNION ALL
    SELECT feed_id, fecha, 'merval_usd', merval_usd, merval, dolar_paralelo, merval / dolar_paralelo
    FROM panel_target
)
SELECT feed_id, fecha, serie, count(*) AS n_rows, max(abs(stored - expected)) AS max_error
FROM checks
WHERE fecha IS NOT NULL AND isfinite(stored) AND isfinite(dividend) AND isfinite(divisor)
    AND divisor <> 0 AND abs(stored - expected) > 0.01 + 0.001 * abs(expected)
GROUP BY ALL
