SELECT *, count(*) AS n_copies FROM panel_target
WHERE fecha IS NOT NULL AND NOT isnan(COLUMNS(* EXCLUDE (feed_id, fecha)))
GROUP BY ALL
