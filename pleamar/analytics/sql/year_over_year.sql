WITH $points,
closes AS (
    SELECT feed_id, serie, date_trunc('month', fecha)::DATE AS month_start,
        arg_max(valor, fecha) AS close_valor
    FROM points GROUP BY ALL
)
SELECT c.*, 100 * (c.close_valor - m.close_valor) / nullif(abs(m.close_valor), 0) AS mom_pct,
    100 * (c.close_valor - y.close_valor) / nullif(abs(y.close_valor), 0) AS yoy_pct
FROM closes c
LEFT JOIN closes m ON m.feed_id = c.feed_id AND m.serie = c.serie
    AND m.month_start = c.month_start - INTERVAL 1 MONTH
LEFT JOIN closes y ON y.feed_id = c.feed_id AND y.serie = c.serie
    AND y.month_start = c.month_start - INTERVAL 12 MONTH
