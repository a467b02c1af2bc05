WITH $known,
slots AS (
    SELECT feed_id, max(run_id) AS run_id, unnest((SELECT list(serie) FROM series_catalog)) AS serie
    FROM (SELECT feed_id, run_id FROM observations) GROUP BY feed_id
)
SELECT feed_id, serie, run_id, last_fecha,
    (max(last_fecha) OVER (PARTITION BY feed_id) - last_fecha)::INTEGER AS days_behind,
    last_fecha IS NULL OR days_behind > 5 AS stalled
FROM (
    SELECT feed_id, serie, run_id, max(fecha) AS last_fecha
    FROM slots LEFT JOIN known USING (feed_id, run_id, serie) GROUP BY ALL
)
