-- uses: rsi_trend_signals, trix_wave_signals, trix_wave_signals_causal
WITH positions AS (
    SELECT 'rsi' AS strategy, * EXCLUDE (position_change) FROM rsi_trend_signals
    UNION ALL SELECT 'trix', * FROM trix_wave_signals
    UNION ALL SELECT 'trix_causal', * FROM trix_wave_signals_causal
), factors AS (
    SELECT *, [symbol, base_currency, frequency, strategy] AS run,
        coalesce(pow(close / lag(close) OVER w, lag(signal) OVER w), 1) AS factor
    FROM positions
    WINDOW w AS (PARTITION BY symbol, base_currency, frequency, strategy ORDER BY datetime)
), grown AS (
    SELECT *, product(factor) OVER (PARTITION BY run ORDER BY datetime) AS growth FROM factors
), results AS (
    SELECT symbol, base_currency, frequency, strategy, count(*) AS bars,
        round_even(10000 * arg_max(growth, datetime), 2) AS final_balance,
        round_even(100 * (arg_max(growth, datetime) - 1), 2) AS total_return_pct,
        round_even(100 * min(growth / peak - 1), 2) AS max_drawdown_pct
    FROM (SELECT *, max(growth) OVER (PARTITION BY run ORDER BY datetime) AS peak FROM grown)
    GROUP BY ALL
)
SELECT *,
    (row_number()
        OVER (PARTITION BY symbol, base_currency, frequency ORDER BY final_balance DESC, strategy))::INTEGER AS place
FROM results
