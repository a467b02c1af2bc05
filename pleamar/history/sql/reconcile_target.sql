WITH $known, $run_values,
loaded AS (
    SELECT feed_id, fecha, serie, if(isnan(cell), NULL, cell) AS loaded_valor
    FROM panel_target UNPIVOT INCLUDE NULLS (cell FOR serie IN ($measures))
)
SELECT DISTINCT feed_id, serie, fecha, loaded_valor, valor AS source_valor, run_id
FROM latest JOIN loaded USING (feed_id, serie, fecha)
WHERE loaded_valor IS DISTINCT FROM valor
