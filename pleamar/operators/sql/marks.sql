-- The latest date of each feed in the target.
marks AS (SELECT feed_id, max(fecha) AS hwm FROM panel_target GROUP BY feed_id)
