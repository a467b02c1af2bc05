-- The dated observations of catalog series whose value is neither null nor NaN.
known AS (
    SELECT * FROM observations
    WHERE fecha IS NOT NULL AND NOT isnan(valor) AND serie IN (SELECT serie FROM series_catalog)
)
