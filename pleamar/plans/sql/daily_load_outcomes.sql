WITH RECURSIVE $responses, $landed_runs, $snapshot_panel, $marks,
runs AS (SELECT DISTINCT feed_id, run_id FROM payloads),
$appended
SELECT c.*,
    CASE WHEN g.run_id IS NULL THEN 'failed' WHEN hwm IS NULL THEN 'initial'
         WHEN n_rows > 0 THEN 'incremental' ELSE 'noop' END AS outcome
FROM run_counts c LEFT JOIN good_runs g USING (feed_id, run_id)
