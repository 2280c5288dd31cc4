-- The signals by which each of those models is judged.
-- uses: weekly_models, rsi_trend_signals, trix_wave_signals
WITH positions AS (
    SELECT 'rsi_trend.py' AS script, * EXCLUDE (position_change) FROM rsi_trend_signals
    UNION ALL
    SELECT 'trix_wave.py', * FROM trix_wave_signals
)
SELECT username, model_name, model_version, datetime, close, signal
FROM weekly_models JOIN positions USING (script, symbol, base_currency, frequency)
UNION ALL
SELECT username, model_name, model_version, datetime, close, signal
FROM weekly_models JOIN model_signals USING (username, model_name, model_version)
WHERE script IS NULL AND published_by IS NULL
