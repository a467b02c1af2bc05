WITH cleaned AS (
    SELECT feed_id, fecha, [if(isnan(cell), NULL, cell) FOR cell IN [$measures]] AS cells
    FROM panel_target
),
conflicts AS (
    SELECT feed_id FROM cleaned WHERE fecha IS NOT NULL
    GROUP BY feed_id, fecha HAVING count(DISTINCT cells) > 1
)
SELECT feed_id, count(*) AS n_rows, count(*) - count(DISTINCT (fecha, cells)) AS n_repeats,
    (SELECT count(*) FROM conflicts c WHERE c.feed_id = t.feed_id) AS n_conflict_dates,
    count(*) FILTER (fecha IS NULL OR list_count(cells) < len(cells)) AS n_incomplete,
    max(fecha) AS hwm,
    ((SELECT max(run_date) FROM load_runs r WHERE r.feed_id = t.feed_id) - hwm)::INTEGER
        AS days_stale
FROM cleaned t GROUP BY feed_id
