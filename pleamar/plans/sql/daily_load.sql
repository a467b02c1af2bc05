WITH RECURSIVE $responses, $landed_runs, $snapshot_panel, $marks,
runs AS (SELECT DISTINCT feed_id, run_id FROM payloads),
$appended
SELECT * FROM panel_target
UNION ALL
SELECT * EXCLUDE (run_id) FROM appended
