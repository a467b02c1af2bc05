-- Stands in for the known observations where infinity is of no use either.
known AS (
    SELECT * FROM observations
    WHERE fecha IS NOT NULL AND isfinite(valor) AND serie IN (SELECT serie FROM series_catalog)
)
