-- One prediction per run and time, beside the real close if there is one.
-- uses: series_closes
SELECT run_id, symbol, datetime, predicted, close
FROM (
    SELECT run_id, symbol, datetime, min(predicted) FILTER (isfinite(predicted)) AS predicted
    FROM model_forecasts
    GROUP BY ALL
)
LEFT JOIN (SELECT * FROM series_closes WHERE base_currency = 'USD' AND frequency = '15min') USING (symbol, datetime)
