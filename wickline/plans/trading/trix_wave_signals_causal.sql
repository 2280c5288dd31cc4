-- uses: trix_wave_signals
SELECT * REPLACE (lag(signal, 1, 0) OVER (PARTITION BY symbol, base_currency, frequency ORDER BY datetime) AS signal)
FROM trix_wave_signals
