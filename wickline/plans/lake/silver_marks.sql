-- The latest silver time of each series.
SELECT symbol, base_currency, frequency, max(datetime) AS mark FROM silver_bars GROUP BY ALL
