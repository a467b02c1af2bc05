-- The complete rows of each feed's newest run.
newest_panel AS (
    SELECT * FROM snapshot_panel
    SEMI JOIN (SELECT feed_id, max(run_id) AS run_id FROM observations GROUP BY feed_id)
    USING (feed_id, run_id)
)
