WITH $known
SELECT feed_id, run_id, fecha, serie, count(DISTINCT valor) AS n_values,
    min(valor) AS min_valor, max(valor) AS max_valor,
    if(count(*) OVER same_date < (SELECT count(*) FROM series_catalog), 0,
       TRY_CAST(product(n_values) OVER same_date AS BIGINT)) AS panel_rows
FROM known GROUP BY feed_id, run_id, fecha, serie
WINDOW same_date AS (PARTITION BY feed_id, run_id, fecha)
QUALIFY n_values > 1
