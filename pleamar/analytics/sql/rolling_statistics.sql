WITH $points
SELECT p.feed_id, p.serie, p.fecha, count(*)::INTEGER AS n_points, avg(w.valor) AS mean_valor,
    stddev_samp(w.valor) AS sd_valor, min(w.valor) AS min_valor, max(w.valor) AS max_valor
FROM points p
JOIN points w
    ON w.feed_id = p.feed_id AND w.serie = p.serie AND w.fecha BETWEEN p.fecha - 29 AND p.fecha
GROUP BY ALL
