WITH dated AS (
    SELECT * FROM observations SEMI JOIN series_catalog USING (serie) WHERE fecha IS NOT NULL
),
slots AS (
    SELECT *, unnest((SELECT list(serie) FROM series_catalog)) AS serie
    FROM (SELECT DISTINCT feed_id, run_id, fecha FROM dated)
),
-- A series without a value offers a null, so that the joins keep every date.
known AS (
    SELECT * FROM slots
    LEFT JOIN (SELECT * FROM dated WHERE NOT isnan(valor)) USING (feed_id, run_id, fecha, serie)
),
$snapshot_panel
SELECT * FROM snapshot_panel
