WITH $points,
gaps AS (
    SELECT *, max(fecha) OVER (PARTITION BY feed_id) AS series_end,
        count_if(valor <= 50) OVER (PARTITION BY feed_id ORDER BY fecha) AS calm_points
    FROM points WHERE serie = 'brecha_dolar_oficial_paralelo'
)
SELECT feed_id, min(fecha) AS first_fecha, max(fecha) AS last_fecha, count(*) AS n_points,
    max(valor) AS peak_gap, first(fecha ORDER BY valor DESC, fecha) AS peak_fecha,
    last_fecha = max(series_end) AS ongoing
FROM gaps WHERE valor > 50 GROUP BY feed_id, calm_points
