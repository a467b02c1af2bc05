WITH RECURSIVE $known, $snapshot_panel, $marks,
runs AS (SELECT DISTINCT feed_id, run_id FROM observations),
$appended
SELECT feed_id, run_id, 1 AS step, '1. Conexión exitosa a la API.' AS message FROM run_counts
UNION ALL
SELECT feed_id, run_id, 2, CASE
    WHEN hwm IS NULL THEN format(
        '2. No hay datos en redshift. Se insertarán los {} registros existentes de la API', n_rows)
    WHEN n_rows > 0 THEN format(
        '2. Existen {} registro/s nuevo/s que será/n cargardo/s en redshift', n_rows)
    ELSE '2. No hay registros nuevos para cargar en redshift.' END
FROM run_counts
UNION ALL
SELECT feed_id, run_id, 3, '3. Carga exitosa en Redshift.' FROM run_counts
WHERE hwm IS NULL OR n_rows > 0
