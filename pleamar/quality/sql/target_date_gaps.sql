WITH neighbours AS (
    SELECT feed_id, fecha AS after_fecha,
        lead(fecha) OVER (PARTITION BY feed_id ORDER BY fecha) AS before_fecha
    FROM (SELECT DISTINCT feed_id, fecha FROM panel_target WHERE fecha IS NOT NULL)
)
SELECT feed_id, after_fecha, before_fecha, count(*)::INTEGER AS n_weekdays
FROM (SELECT *, unnest(range(after_fecha + 1, before_fecha, INTERVAL 1 DAY)) AS day FROM neighbours)
WHERE isodow(day) <= 5 GROUP BY ALL
