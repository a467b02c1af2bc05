WITH bodies AS (
    SELECT run_id, string_agg(message, chr(10) || chr(10) ORDER BY step, logged_at, message) AS body
    FROM (SELECT DISTINCT * FROM run_log WHERE message IS NOT NULL) GROUP BY run_id
)
SELECT run_id, sender, receiver,
    coalesce(subject_prefix, 'Carga diaria') || ': ' || day(run_date) || ' de '
        || ['Enero', 'Febrero', 'Marzo', 'Abril', 'Mayo', 'Junio', 'Julio', 'Agosto', 'Septiembre',
            'Octubre', 'Noviembre', 'Diciembre'][month(run_date)]
        || ' de ' || year(run_date) AS subject,
    body
FROM bodies JOIN load_runs USING (run_id) LEFT JOIN feeds USING (feed_id)
