WITH $points,
moves AS (
    SELECT *, (valor - lag(valor) OVER by_date) / nullif(abs(lag(valor) OVER by_date), 0) AS move
    FROM points WINDOW by_date AS (PARTITION BY feed_id, serie ORDER BY fecha)
    QUALIFY move IS NOT NULL
)
SELECT feed_id, a.serie AS serie_a, b.serie AS serie_b, count(*) AS n_dates,
    if(least(var_pop(a.move), var_pop(b.move)) < 1e-18, NULL, corr(a.move, b.move)) AS correlation
FROM moves a JOIN moves b USING (feed_id, fecha)
WHERE a.serie < b.serie GROUP BY ALL HAVING n_dates >= 10
