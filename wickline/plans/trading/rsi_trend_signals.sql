-- uses: rsi_positions
SELECT * EXCLUDE (source),
    signal - lag(signal) OVER (PARTITION BY symbol, base_currency, frequency ORDER BY datetime) AS position_change
FROM rsi_positions
WHERE source = 'silver'
