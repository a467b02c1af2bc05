WITH $points,
islands AS (
    SELECT *, max(fecha) OVER (PARTITION BY feed_id, serie) AS series_end,
        row_number() OVER (PARTITION BY feed_id, serie ORDER BY fecha)
            - row_number() OVER (PARTITION BY feed_id, serie, valor ORDER BY fecha) AS island
    FROM points
)
SELECT feed_id, serie, min(fecha) AS first_fecha, max(fecha) AS last_fecha, valor,
    count(*) AS n_points, last_fecha = max(series_end) AS ongoing
FROM islands GROUP BY feed_id, serie, valor, island HAVING n_points >= 5
