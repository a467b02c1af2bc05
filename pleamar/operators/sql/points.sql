-- Each loaded series' greatest finite value per date.
points AS (
    SELECT feed_id, serie, fecha, max(valor) AS valor
    FROM (UNPIVOT panel_target ON COLUMNS(* EXCLUDE (feed_id, fecha)) INTO NAME serie VALUE valor)
    WHERE fecha IS NOT NULL AND isfinite(valor)
    GROUP BY ALL
)
