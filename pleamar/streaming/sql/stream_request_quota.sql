SELECT feed_id, fetched_at::DATE AS fetch_date, count(DISTINCT payload_id) AS n_requests,
    count(DISTINCT payload_id) FILTER (attempt > 1) AS n_retries,
    greatest(100 - n_requests, 0) AS remaining, n_requests > 100 AS over_quota
FROM payloads GROUP BY feed_id, fetch_date
