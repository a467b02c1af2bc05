WITH $known, $run_values,
steps AS (
    SELECT *, lag(run_id) OVER (PARTITION BY feed_id ORDER BY run_id) AS previous_run_id
    FROM (SELECT DISTINCT feed_id, run_id FROM known)
    QUALIFY previous_run_id IS NOT NULL
),
newer AS (SELECT * FROM steps JOIN run_values USING (feed_id, run_id)),
older AS (
    SELECT s.*, serie, fecha, valor
    FROM steps s JOIN run_values v ON v.feed_id = s.feed_id AND v.run_id = s.previous_run_id
)
SELECT feed_id, run_id, serie, fecha, previous_run_id,
    CASE WHEN older.valor IS NULL THEN 'added' WHEN newer.valor IS NULL THEN 'removed'
         ELSE 'changed' END AS change_kind,
    older.valor AS old_valor, newer.valor AS new_valor
FROM newer FULL JOIN older USING (feed_id, run_id, previous_run_id, serie, fecha)
WHERE older.valor IS DISTINCT FROM newer.valor
