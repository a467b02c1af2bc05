WITH $responses
SELECT payload_id, record_no::INTEGER AS record_no, feed_id, run_id, serie, fecha, valor
FROM responses JOIN series_catalog USING (code) JOIN records USING (payload_id)
WHERE reason IS NULL
