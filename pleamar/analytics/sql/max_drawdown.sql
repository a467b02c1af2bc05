WITH $points,
falls AS (
    SELECT *, max(valor) OVER (PARTITION BY feed_id, serie ORDER BY fecha) AS peak,
        1 - valor / peak AS drawdown
    FROM points WHERE serie IN ('reservas_internacionales', 'merval', 'merval_usd') AND valor > 0
),
troughs AS (
    SELECT * FROM falls WHERE drawdown > 0
    QUALIFY row_number() OVER (PARTITION BY feed_id, serie ORDER BY drawdown DESC, fecha) = 1
)
SELECT feed_id, serie, t.drawdown, min(f.fecha) FILTER (f.valor = t.peak) AS peak_fecha,
    t.fecha AS trough_fecha,
    min(f.fecha) FILTER (f.fecha > t.fecha AND f.valor >= t.peak) AS recovery_fecha
FROM troughs t JOIN falls f USING (feed_id, serie) GROUP BY ALL
