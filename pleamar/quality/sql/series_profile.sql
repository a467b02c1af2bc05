SELECT feed_id, serie, serie IN (SELECT serie FROM series_catalog) AS in_catalog,
    count(*) AS n_rows, count(*) FILTER (fecha IS NULL) AS n_undated,
    count(*) FILTER (valor IS NULL OR isnan(valor)) AS n_missing,
    count(DISTINCT run_id) AS n_runs, count(DISTINCT fecha) AS n_dates,
    min(fecha) AS first_fecha, max(fecha) AS last_fecha,
    min(valor) FILTER (isfinite(valor)) AS min_valor,
    max(valor) FILTER (isfinite(valor)) AS max_valor
FROM observations GROUP BY feed_id, serie
