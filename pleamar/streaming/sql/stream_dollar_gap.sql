WITH rates AS (SELECT * FROM observations WHERE isfinite(valor) AND valor > 0)
SELECT DISTINCT feed_id, run_id, fecha, o.valor AS dolar_oficial, p.valor AS dolar_paralelo,
    100 * (p.valor - o.valor) / o.valor AS gap_pct
FROM rates o JOIN rates p USING (feed_id, run_id, fecha)
WHERE o.serie = 'dolar_oficial' AND p.serie = 'dolar_paralelo'
