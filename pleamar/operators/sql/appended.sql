-- The runs applied one after another: the mark that each meets, and the rows that it adds.
turns AS (SELECT *, row_number() OVER (PARTITION BY feed_id ORDER BY run_id) AS turn FROM runs),
reach AS (SELECT feed_id, run_id, max(fecha) AS last_fecha FROM snapshot_panel GROUP BY ALL),
run_marks AS (
    SELECT feed_id, run_id, turn, hwm FROM turns LEFT JOIN marks USING (feed_id) WHERE turn = 1
    UNION ALL
    SELECT t.feed_id, t.run_id, t.turn, greatest(m.hwm, r.last_fecha)
    FROM run_marks m
    JOIN turns t ON t.feed_id = m.feed_id AND t.turn = m.turn + 1
    LEFT JOIN reach r ON r.feed_id = m.feed_id AND r.run_id = m.run_id
),
appended AS (
    SELECT p.* FROM snapshot_panel p JOIN run_marks USING (feed_id, run_id)
    WHERE hwm IS NULL OR fecha > hwm
),
run_counts AS (
    SELECT feed_id, run_id, hwm, count(fecha) AS n_rows
    FROM run_marks LEFT JOIN appended USING (feed_id, run_id) GROUP BY ALL
)
