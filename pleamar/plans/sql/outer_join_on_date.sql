WITH rates AS (SELECT * REPLACE (if(isnan(valor), NULL, valor) AS valor) FROM observations)
SELECT coalesce(o.feed_id, p.feed_id) AS feed_id, coalesce(o.run_id, p.run_id) AS run_id,
    coalesce(o.fecha, p.fecha) AS fecha, o.valor AS dolar_oficial, p.valor AS dolar_paralelo
FROM (SELECT * FROM rates WHERE serie = 'dolar_oficial') o
FULL JOIN (SELECT * FROM rates WHERE serie = 'dolar_paralelo') p
    ON o.feed_id = p.feed_id AND o.run_id = p.run_id AND o.fecha IS NOT DISTINCT FROM p.fecha
