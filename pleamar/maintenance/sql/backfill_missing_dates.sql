WITH $known, $snapshot_panel, $marks
SELECT p.*, coalesce(fecha < hwm, false) AS below_mark
FROM snapshot_panel p ANTI JOIN panel_target USING (feed_id, fecha) LEFT JOIN marks USING (feed_id)
QUALIFY run_id = min(run_id) OVER (PARTITION BY feed_id, fecha)
