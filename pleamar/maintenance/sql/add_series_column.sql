WITH known AS (SELECT * FROM observations WHERE serie = 'tasa_politica' AND NOT isnan(valor)),
$run_values
SELECT t.*, valor AS tasa_politica FROM panel_target t LEFT JOIN latest USING (feed_id, fecha)
