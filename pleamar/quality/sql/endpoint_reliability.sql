SELECT code, fetched_at::DATE AS fetch_date, count(*) AS n_requests,
    count(*) FILTER (attempt > 1) AS n_retries,
    count(*) FILTER (http_status IS DISTINCT FROM 200) AS n_errors,
    count(DISTINCT feed_id) AS n_feeds, coalesce(sum(strlen(body)), 0)::BIGINT AS body_bytes,
    n_errors / n_requests AS error_share
FROM (SELECT DISTINCT ON (payload_id) * FROM payloads) GROUP BY code, fetch_date
