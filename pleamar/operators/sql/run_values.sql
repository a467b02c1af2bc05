-- Each point's value in each run that has it, and in the newest such run.
run_values AS (
    SELECT feed_id, serie, fecha, run_id, max(valor) AS valor FROM known GROUP BY ALL
),
latest AS (
    SELECT * FROM run_values QUALIFY run_id = max(run_id) OVER (PARTITION BY feed_id, serie, fecha)
)
