SELECT feed_id, serie, code, fecha, valor, count(*) AS n_rows
FROM (UNPIVOT panel_target ON $measures INTO NAME serie VALUE valor)
JOIN series_catalog USING (serie)
WHERE fecha IS NOT NULL AND NOT isnan(valor)
GROUP BY ALL
