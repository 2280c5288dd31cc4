-- The last usable close of each predictor symbol and date.
SELECT symbol AS predictor, datetime::DATE AS date, first(close ORDER BY datetime DESC, audit_time, close) AS price
FROM macro_bars
WHERE isfinite(close) AND close > 0 AND NOT (type = 'commodities' AND frequency = '15min')
GROUP BY ALL
