WITH $points,
differences AS (
    SELECT *, lag(valor) OVER by_date AS previous, valor - previous AS y,
        previous - lag(valor, 2) OVER by_date AS x
    FROM points WINDOW by_date AS (PARTITION BY feed_id, serie ORDER BY fecha)
),
forecasts AS (
    SELECT serie, valor, previous,
        previous + if(var_pop(x) OVER past < 1e-12, regr_avgy(y, x) OVER past,
                      regr_intercept(y, x) OVER past + x * regr_slope(y, x) OVER past) AS forecast
    FROM differences
    WINDOW past AS (
        PARTITION BY feed_id, serie ORDER BY fecha ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
    QUALIFY count(*) OVER past >= 20
)
SELECT serie, count(*) AS n_forecasts,
    avg(if(valor = forecast, 0, 200 * abs(valor - forecast) / (abs(valor) + abs(forecast))))
        AS model_error_pct,
    avg(if(valor = previous, 0, 200 * abs(valor - previous) / (abs(valor) + abs(previous))))
        AS no_change_error_pct
FROM forecasts GROUP BY serie
