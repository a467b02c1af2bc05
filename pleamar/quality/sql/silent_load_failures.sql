WITH announcements AS (
    SELECT run_id, regexp_extract_all(message, '[0-9]+')[2] AS digits
    FROM run_log WHERE step = 2 AND message IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY logged_at DESC, message DESC) = 1
)
SELECT run_id, feed_id, run_date, TRY_CAST(digits AS BIGINT) AS n_announced
FROM announcements LEFT JOIN load_runs USING (run_id)
WHERE length(digits) <= 18 AND run_id NOT IN (SELECT run_id FROM run_log WHERE step = 3)
