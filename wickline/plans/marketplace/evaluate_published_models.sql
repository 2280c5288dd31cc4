-- uses: version_files, model_catalog, rsi_trend_signals, trix_wave_signals
WITH scripts AS (
    SELECT username, model_name, model_version, min(file) AS script
    FROM version_files
    WHERE file IN ('rsi_trend.py', 'trix_wave.py')
    GROUP BY ALL
), positions AS (
    SELECT 'rsi_trend.py' AS script, * EXCLUDE (position_change) FROM rsi_trend_signals
    UNION ALL
    SELECT 'trix_wave.py', * FROM trix_wave_signals
)
SELECT datetime, close, signal, username, model_name, model_version, model_type, symbol, frequency, base_currency
FROM model_catalog
JOIN scripts USING (username, model_name, model_version)
JOIN positions USING (script, symbol, base_currency, frequency)
