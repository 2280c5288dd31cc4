-- One finite, positive close per silver series and time: the one stored first, then the lowest.
SELECT symbol, base_currency, frequency, datetime, first(close ORDER BY audit_time, close) AS close
FROM silver_bars
WHERE isfinite(close) AND close > 0
GROUP BY ALL
