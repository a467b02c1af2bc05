WITH $staged, $marks
SELECT s.* FROM staged_rows s LEFT JOIN marks USING (feed_id) WHERE hwm IS NULL OR fecha > hwm
