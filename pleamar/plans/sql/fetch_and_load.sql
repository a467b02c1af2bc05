WITH RECURSIVE $responses, $marks,
taken AS (
    SELECT greatest(max(run_id), 0) FROM (SELECT run_id FROM load_runs UNION SELECT run_id FROM payloads)
),
runs AS (SELECT feed_id, (FROM taken) + row_number() OVER (ORDER BY feed_id) AS run_id FROM feeds),
answers AS (
    SELECT feed_id, serie, payload_id, reason FROM responses JOIN series_catalog USING (code)
    QUALIFY row_number() OVER (PARTITION BY feed_id, code ORDER BY run_id DESC, payload_id DESC) = 1
),
good_feeds AS (
    SELECT feed_id FROM answers WHERE reason IS NULL
    GROUP BY feed_id HAVING count(*) = (SELECT count(*) FROM series_catalog)
),
known AS (
    SELECT feed_id, run_id, serie, fecha, valor
    FROM runs JOIN good_feeds USING (feed_id) JOIN answers USING (feed_id)
    JOIN records USING (payload_id)
    WHERE fecha IS NOT NULL AND valor IS NOT NULL
),
$snapshot_panel, $appended
SELECT *,
    CASE WHEN feed_id NOT IN (FROM good_feeds) THEN 'failed' WHEN hwm IS NULL THEN 'initial'
         WHEN n_rows > 0 THEN 'incremental' ELSE 'noop' END AS outcome
FROM run_counts
