WITH $known, $run_values
SELECT feed_id, serie, fecha, arg_max(valor, run_id) AS valor, max(run_id) AS run_id,
    min(run_id) AS first_run_id
FROM run_values GROUP BY ALL
