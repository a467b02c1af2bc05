SELECT fecha, count(*) AS n_rows, count(DISTINCT feed_id) AS n_feeds,
    sum(len([cell FOR cell IN [$measures] IF NOT isnan(cell)]))::BIGINT AS n_values
FROM panel_target GROUP BY fecha
