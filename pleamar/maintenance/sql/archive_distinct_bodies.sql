SELECT payload_id, min(payload_id) OVER same AS stored_payload_id,
    count(*) OVER same AS n_identical, strlen(body) AS body_bytes
FROM (SELECT DISTINCT payload_id, feed_id, code, body FROM payloads WHERE body IS NOT NULL)
WINDOW same AS (PARTITION BY feed_id, code, body)
