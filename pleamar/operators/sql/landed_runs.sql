-- The runs whose last response for every series is good, and the known values in those responses.
last_responses AS (
    SELECT * FROM responses JOIN series_catalog USING (code)
    QUALIFY payload_id = max(payload_id) OVER (PARTITION BY feed_id, run_id, code)
),
good_runs AS (
    SELECT feed_id, run_id FROM last_responses WHERE reason IS NULL
    GROUP BY ALL HAVING count(*) = (SELECT count(*) FROM series_catalog)
),
known AS (
    SELECT feed_id, run_id, serie, fecha, valor
    FROM last_responses JOIN good_runs USING (feed_id, run_id) JOIN records USING (payload_id)
    WHERE fecha IS NOT NULL AND valor IS NOT NULL
)
