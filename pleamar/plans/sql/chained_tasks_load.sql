WITH $responses, $landed_runs, $snapshot_panel, $marks,
newest AS (SELECT feed_id, max(run_id) AS run_id FROM payloads GROUP BY feed_id),
counted AS (
    SELECT feed_id, run_id, count(fecha) AS n_staged, max(fecha) AS reach,
        count(fecha) FILTER (hwm IS NULL OR fecha > hwm) AS n_selected
    FROM newest JOIN good_runs USING (feed_id, run_id)
    LEFT JOIN snapshot_panel USING (feed_id, run_id) LEFT JOIN marks USING (feed_id)
    GROUP BY ALL
),
sizes AS (SELECT feed_id, count(*) AS n_before FROM panel_target GROUP BY feed_id)
SELECT feed_id, run_id, n_staged, n_selected,
    CASE WHEN hwm IS NOT NULL AND n_selected = 0 THEN 2 WHEN n_selected >= 0 THEN 3 END
        AS n_paragraphs,
    coalesce(n_before, 0) + coalesce(n_selected, 0) AS target_rows,
    greatest(hwm, reach) AS last_fecha
FROM newest LEFT JOIN counted USING (feed_id, run_id)
LEFT JOIN marks USING (feed_id) LEFT JOIN sizes USING (feed_id)
