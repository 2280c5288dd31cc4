-- Predicted minus actual, wherever both exist.
-- uses: paired_forecasts
SELECT *, predicted - close AS miss FROM paired_forecasts WHERE predicted - close IS NOT NULL
