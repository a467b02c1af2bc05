WITH $known, $run_values,
marked AS (
    SELECT *, valor IS DISTINCT FROM lag(valor) OVER by_run AS is_start FROM run_values
    WINDOW by_run AS (PARTITION BY feed_id, serie, fecha ORDER BY run_id)
),
numbered AS (
    SELECT *, (count_if(is_start) OVER by_run)::INTEGER AS version_no FROM marked
    WINDOW by_run AS (PARTITION BY feed_id, serie, fecha ORDER BY run_id)
)
SELECT feed_id, serie, fecha, version_no, max(valor) AS valor, min(run_id) AS from_run_id,
    lead(min(run_id)) OVER (PARTITION BY feed_id, serie, fecha ORDER BY version_no) AS to_run_id,
    count(*) AS n_runs
FROM numbered GROUP BY feed_id, serie, fecha, version_no
