WITH RECURSIVE $known, $snapshot_panel, $marks,
runs AS (SELECT DISTINCT feed_id, run_id FROM observations),
$appended
SELECT * FROM appended
