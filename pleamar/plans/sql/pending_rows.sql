WITH $known, $snapshot_panel, $newest_panel, $marks
SELECT p.* FROM newest_panel p LEFT JOIN marks USING (feed_id) WHERE hwm IS NULL OR fecha > hwm
