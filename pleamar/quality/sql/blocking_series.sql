WITH $known,
lacking AS (
    SELECT feed_id, fecha, [name FOR name IN names IF name NOT IN present] AS series
    FROM (
        SELECT feed_id, fecha, list(serie) AS present,
            (SELECT list(serie) FROM series_catalog) AS names
        FROM known GROUP BY feed_id, run_id, fecha
    )
    QUALIFY min(len(series)) OVER (PARTITION BY feed_id, fecha) > 0
)
SELECT feed_id, series[1] AS serie, count(DISTINCT fecha) AS n_dates,
    min(fecha) AS first_fecha, max(fecha) AS last_fecha
FROM lacking WHERE len(series) = 1 GROUP BY ALL
