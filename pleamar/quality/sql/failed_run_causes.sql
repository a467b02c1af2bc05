WITH $responses, $landed_runs,
expected AS (
    SELECT *, unnest((SELECT list(code) FROM series_catalog)) AS code
    FROM (SELECT DISTINCT feed_id, run_id FROM payloads)
)
SELECT feed_id, run_id, c.serie, coalesce(r.reason, 'no_response') AS reason
FROM expected
JOIN series_catalog c USING (code)
LEFT JOIN last_responses r USING (feed_id, run_id, code)
WHERE payload_id IS NULL OR r.reason IS NOT NULL
QUALIFY c.ordinal = min(c.ordinal) OVER (PARTITION BY feed_id, run_id)
