-- uses: series_closes, paired_forecasts
SELECT run_id, symbol, datetime, actual.close, predicted, actual.close - predicted AS difference
FROM (SELECT run_id, symbol, min(datetime) AS opens, max(datetime) AS ends FROM model_forecasts GROUP BY ALL)
JOIN series_closes AS actual USING (symbol)
LEFT JOIN paired_forecasts USING (run_id, symbol, datetime)
WHERE base_currency = 'USD' AND frequency = '15min' AND datetime BETWEEN opens AND ends
