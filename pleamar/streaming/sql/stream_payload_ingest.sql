WITH $responses,
sizes AS (SELECT payload_id, count(*) AS n, max(fecha) AS last_fecha FROM records GROUP BY ALL)
SELECT feed_id, serie, count(*) FILTER (reason IS NULL) AS n_accepted, count(reason) AS n_rejected,
    coalesce(sum(n) FILTER (reason IS NULL), 0)::BIGINT AS n_records,
    max(last_fecha) FILTER (reason IS NULL) AS last_fecha
FROM responses JOIN series_catalog USING (code) LEFT JOIN sizes USING (payload_id) GROUP BY ALL
