WITH $known,
arrivals AS (SELECT feed_id, fecha, serie, min(fetched_at) AS arrived FROM known GROUP BY ALL)
SELECT feed_id, fecha, min(arrived) AS first_seen_at, max(arrived) AS completed_at,
    first(serie ORDER BY arrived DESC, ordinal DESC) AS last_serie
FROM arrivals JOIN series_catalog USING (serie)
GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM series_catalog)
