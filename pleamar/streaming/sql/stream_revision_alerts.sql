WITH $finite, $points
SELECT DISTINCT feed_id, serie, fecha, k.valor, p.valor AS loaded_valor
FROM known k JOIN points p USING (feed_id, serie, fecha)
WHERE abs(k.valor - p.valor) > 0.001 * abs(p.valor)
