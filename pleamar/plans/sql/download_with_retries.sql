WITH $responses,
runs AS (SELECT feed_id, run_id, min(fetched_at)::DATE AS run_date FROM payloads GROUP BY ALL),
recorded AS (SELECT DISTINCT responses.*, attempt FROM responses JOIN payloads USING (payload_id)),
-- Every request of six full attempts, and whether its answer would be good.
possible AS (
    SELECT r.feed_id, r.run_id, run_date, tries.attempt, ordinal,
        coalesce(arg_max(reason IS NULL, payload_id), false) AS is_good
    FROM runs r CROSS JOIN range(1, 7) AS tries (attempt) CROSS JOIN series_catalog c
    LEFT JOIN recorded p ON (p.feed_id, p.run_id, p.code) = (r.feed_id, r.run_id, c.code)
        AND p.attempt <= tries.attempt
    GROUP BY ALL
),
attempts AS (
    SELECT feed_id, run_id, run_date, attempt, bool_and(is_good) AS is_whole,
        coalesce(min(ordinal) FILTER (NOT is_good), max(ordinal)) AS cost
    FROM possible GROUP BY ALL
),
needed AS (
    FROM attempts
    QUALIFY attempt <= coalesce(min(attempt) FILTER (is_whole) OVER (PARTITION BY feed_id, run_id), 6)
),
paid AS (
    SELECT *, least(cost, greatest(
        100 + cost - sum(cost) OVER (PARTITION BY feed_id, run_date ORDER BY run_id, attempt), 0
    )) AS made
    FROM needed
)
SELECT feed_id, run_id, count_if(made > 0)::INT AS n_attempts, sum(made)::INT AS n_requests,
    CASE WHEN bool_or(made < cost) THEN 'out_of_quota' WHEN bool_or(is_whole) THEN 'complete'
         ELSE 'failed' END AS outcome
FROM paid GROUP BY ALL
