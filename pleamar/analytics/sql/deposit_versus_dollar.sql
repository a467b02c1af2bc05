WITH $points,
kept AS (
    SELECT feed_id, fecha, max(valor) FILTER (serie = 'tasa_depositos_30_dias') AS rate,
        max(valor) FILTER (serie = 'dolar_paralelo') AS price
    FROM points GROUP BY ALL HAVING rate > 0 AND price > 0
),
steps AS (
    SELECT *, 1 + lag(rate) OVER by_date / 100 * (fecha - lag(fecha) OVER by_date) / 365 AS growth
    FROM kept WINDOW by_date AS (PARTITION BY feed_id ORDER BY fecha)
)
SELECT feed_id, fecha, coalesce(product(growth) OVER by_date, 1) AS deposit_index,
    price / first(price) OVER by_date AS dollar_index,
    deposit_index / dollar_index AS deposit_in_dollars
FROM steps WINDOW by_date AS (PARTITION BY feed_id ORDER BY fecha)
