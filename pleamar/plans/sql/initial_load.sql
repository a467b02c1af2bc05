WITH $known, $snapshot_panel, $newest_panel
SELECT * EXCLUDE (run_id) FROM newest_panel
