WITH $known,
seen AS (
    SELECT feed_id, serie, fecha, first(valor ORDER BY run_id DESC, valor DESC) AS valor
    FROM known WHERE fetched_at < TIMESTAMP '2024-04-01' GROUP BY ALL
)
SELECT *, list_count([$measures])::INTEGER AS n_series
FROM (PIVOT seen ON serie IN ($measures) USING max(valor) GROUP BY feed_id, fecha)
