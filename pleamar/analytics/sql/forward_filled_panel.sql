WITH $known, $run_values,
days AS (
    SELECT feed_id, unnest(generate_series(min(fecha), max(fecha), INTERVAL 1 DAY))::DATE AS fecha
    FROM latest GROUP BY feed_id
),
filled AS (
    SELECT s.feed_id, s.fecha, s.serie, valor,
        (count(*) FILTER (l.fecha < s.fecha) OVER (PARTITION BY s.feed_id, s.fecha))::INTEGER
            AS n_carried
    FROM (SELECT *, unnest((SELECT list(serie) FROM series_catalog)) AS serie FROM days) s
    ASOF LEFT JOIN latest l ON l.feed_id = s.feed_id AND l.serie = s.serie AND l.fecha <= s.fecha
)
SELECT feed_id, fecha, $measures, n_carried
FROM (PIVOT filled ON serie IN ($measures) USING max(valor) GROUP BY feed_id, fecha, n_carried)
