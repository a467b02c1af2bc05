WITH $known,
lags AS (
    SELECT serie, (min(fetched_at)::DATE - fecha)::INTEGER AS lag
    FROM known GROUP BY feed_id, serie, fecha
    QUALIFY fecha >= (min(min(fetched_at)) OVER (PARTITION BY feed_id))::DATE
)
SELECT serie, count(*) AS n_points, avg(lag) AS mean_lag,
    list(lag ORDER BY lag)[(50 * count(*) + 99) // 100] AS median_lag,
    list(lag ORDER BY lag)[(95 * count(*) + 99) // 100] AS p95_lag,
    max(lag) AS max_lag
FROM lags GROUP BY serie
