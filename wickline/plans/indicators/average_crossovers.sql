-- uses: moving_averages_rsi
SELECT symbol, base_currency, frequency, datetime, if(side > 0, 'up', 'down') AS direction, sma_50, sma_200
FROM (
    SELECT *, if(abs(sma_50 - sma_200) <= 1e-10 * sma_200, 0, sign(sma_50 - sma_200)) AS side FROM moving_averages_rsi
)
QUALIFY side * lag(side) OVER (PARTITION BY symbol, base_currency, frequency ORDER BY datetime) = -1
