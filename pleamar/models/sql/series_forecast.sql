WITH $points,
differences AS (
    SELECT *, valor - lag(valor) OVER by_date AS y,
        lag(valor) OVER by_date - lag(valor, 2) OVER by_date AS x
    FROM points WINDOW by_date AS (PARTITION BY feed_id, serie ORDER BY fecha)
)
SELECT feed_id, serie, count(*) AS n_points, max(fecha) AS last_fecha,
    if(var_pop(x) < 1e-12, regr_avgy(y, x), regr_intercept(y, x)) AS intercept,
    if(var_pop(x) < 1e-12, 0, regr_slope(y, x)) AS slope,
    arg_max(valor, fecha) + intercept + slope * arg_max(y, fecha) AS forecast
FROM differences GROUP BY feed_id, serie HAVING n_points >= 20
