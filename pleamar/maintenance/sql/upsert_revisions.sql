WITH $known, $snapshot_panel,
incoming AS (
    SELECT * FROM snapshot_panel QUALIFY run_id = max(run_id) OVER (PARTITION BY feed_id, fecha)
)
SELECT feed_id, fecha, $measures, run_id,
    if(EXISTS (SELECT 1 FROM panel_target t WHERE t.feed_id = i.feed_id AND t.fecha = i.fecha),
       'replaced', 'inserted') AS merge_action
FROM incoming i
UNION ALL
SELECT *, NULL, 'kept' FROM panel_target ANTI JOIN incoming USING (feed_id, fecha)
