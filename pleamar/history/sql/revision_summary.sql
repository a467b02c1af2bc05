WITH $finite, $run_values,
ends AS (
    SELECT serie, arg_min(valor, run_id) AS first_valor, arg_max(valor, run_id) AS last_valor,
        if(last_valor <> first_valor AND first_valor <> 0,
           100 * (last_valor - first_valor) / abs(first_valor), NULL) AS revision
    FROM run_values GROUP BY feed_id, serie, fecha HAVING count(*) > 1
)
SELECT serie, count(*) AS n_points, count(*) FILTER (last_valor <> first_valor) AS n_revised,
    avg(revision) AS mean_pct, avg(abs(revision)) AS mean_abs_pct, max(abs(revision)) AS max_abs_pct
FROM ends GROUP BY serie
