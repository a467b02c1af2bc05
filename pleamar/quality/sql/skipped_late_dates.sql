WITH RECURSIVE $known, $snapshot_panel, $marks,
runs AS (SELECT DISTINCT feed_id, run_id FROM observations),
$appended
SELECT feed_id, fecha, run_id, hwm, (hwm - fecha)::INTEGER AS days_behind
FROM (SELECT feed_id, fecha, min(run_id) AS run_id FROM snapshot_panel GROUP BY ALL)
ANTI JOIN panel_target USING (feed_id, fecha)
JOIN run_marks USING (feed_id, run_id)
WHERE fecha < hwm
