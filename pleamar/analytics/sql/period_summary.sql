WITH $points
SELECT feed_id, serie, grain, date_trunc(grain, fecha)::DATE AS period_start, count(*) AS n_points,
    arg_min(valor, fecha) AS open_valor, arg_max(valor, fecha) AS close_valor,
    min(valor) AS min_valor, max(valor) AS max_valor, avg(valor) AS mean_valor
FROM (SELECT *, unnest(['month', 'quarter', 'year']) AS grain FROM points) GROUP BY ALL
