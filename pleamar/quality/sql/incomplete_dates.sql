WITH $known,
slots AS (
    SELECT *, unnest((SELECT list(serie) FROM series_catalog)) AS serie
    FROM (SELECT DISTINCT feed_id, run_id, fecha
          FROM observations SEMI JOIN series_catalog USING (serie) WHERE fecha IS NOT NULL)
)
SELECT feed_id, run_id, fecha, count(*)::INTEGER AS n_missing,
    string_agg(serie, ',' ORDER BY ordinal) AS missing_series
FROM slots ANTI JOIN known USING (feed_id, run_id, fecha, serie) JOIN series_catalog USING (serie)
GROUP BY ALL
