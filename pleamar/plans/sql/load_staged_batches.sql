WITH $staged,
loaded AS (
    SELECT run_id, count(*) AS n_rows, min(fecha) AS first_fecha, max(fecha) AS last_fecha
    FROM staged_rows GROUP BY run_id
),
sizes AS (
    SELECT feed_id, count(*) AS target_rows
    FROM (SELECT feed_id FROM panel_target UNION ALL SELECT feed_id FROM staged_rows)
    GROUP BY feed_id
)
SELECT run_id, feed_id,
    CASE WHEN run_id NOT IN (SELECT run_id FROM lines) THEN 'empty'
         WHEN run_id IN (SELECT run_id FROM faults) THEN 'rejected' ELSE 'loaded' END AS status,
    coalesce(n_rows, 0) AS n_rows, first_fecha, last_fecha, coalesce(target_rows, 0) AS target_rows
FROM staged_files LEFT JOIN loaded USING (run_id) LEFT JOIN sizes USING (feed_id)
