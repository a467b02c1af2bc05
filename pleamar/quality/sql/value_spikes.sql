WITH $points
SELECT *, median(valor) OVER nearby AS local_median FROM points
WINDOW nearby AS (
    PARTITION BY feed_id, serie ORDER BY fecha ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
QUALIFY count(*) OVER nearby >= 4 AND abs(valor - local_median) > 0.5 * abs(local_median)
