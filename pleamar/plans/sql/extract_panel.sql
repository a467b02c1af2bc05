WITH $responses, $landed_runs, $snapshot_panel
SELECT * FROM snapshot_panel
