WITH $points
SELECT *, (fecha - lag(fecha) OVER by_date)::INTEGER AS days_elapsed,
    valor - lag(valor) OVER by_date AS abs_change,
    100 * abs_change / nullif(abs(lag(valor) OVER by_date), 0) AS pct_change
FROM points WINDOW by_date AS (PARTITION BY feed_id, serie ORDER BY fecha)
