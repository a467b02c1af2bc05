WITH RECURSIVE $points,
numbered AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY feed_id, serie ORDER BY fecha) AS place FROM points
),
smoothed AS (
    SELECT *, NULL::DOUBLE AS forecast, valor AS smooth_level, 0::DOUBLE AS slope
    FROM numbered WHERE place = 1
    UNION ALL
    SELECT n.*, s.smooth_level + s.slope AS expected, 0.3 * n.valor + 0.7 * expected AS new_level,
        0.1 * (new_level - s.smooth_level) + 0.9 * s.slope
    FROM smoothed s
    JOIN numbered n ON n.feed_id = s.feed_id AND n.serie = s.serie AND n.place = s.place + 1
)
SELECT feed_id, serie, fecha, valor, smooth_level, slope, forecast FROM smoothed
