-- uses: loaded_bars
SELECT symbol, base_currency, type, datetime, datetime::DATE AS date, strftime(datetime, '%H:%M:%S') AS time, frequency,
    year(datetime)::INTEGER AS year, month(datetime)::INTEGER AS month, day(datetime)::INTEGER AS day,
    open, high, low, close, volume, trades, DATE '2024-09-23' AS audit_time
FROM loaded_bars
QUALIFY load_date = max(load_date) OVER (PARTITION BY type) AND datetime IS NOT NULL
