WITH answers AS (
    SELECT * FROM payloads
    QUALIFY row_number() OVER (PARTITION BY feed_id, code ORDER BY run_id DESC, payload_id DESC) = 1
),
requests AS (
    SELECT feed_id, base_url, unnest((SELECT list(code) FROM series_catalog)) AS code FROM feeds
)
SELECT feed_id, code, rtrim(base_url, '/') || '/' || code AS url, http_status, body,
    coalesce(http_status = 200, false) AND body IS NOT NULL AS ok
FROM requests LEFT JOIN answers USING (feed_id, code)
