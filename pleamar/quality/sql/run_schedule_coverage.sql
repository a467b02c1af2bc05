WITH due AS (
    SELECT feed_id,
        unnest(generate_series(min(run_date), max(run_date), INTERVAL 1 DAY))::DATE AS day
    FROM load_runs GROUP BY feed_id
),
days AS (
    SELECT d.feed_id, day, count(run_id) AS runs, count(*) FILTER (run_kind = 'manual') AS manual
    FROM due d LEFT JOIN load_runs r ON r.feed_id = d.feed_id AND r.run_date = d.day GROUP BY ALL
)
SELECT feed_id, date_trunc('month', day)::DATE AS month_start, count(*)::INTEGER AS n_due,
    count_if(runs = 0)::INTEGER AS n_missed, count_if(runs > 1)::INTEGER AS n_repeated,
    sum(runs)::BIGINT AS n_runs, sum(manual)::BIGINT AS n_manual
FROM days GROUP BY ALL
