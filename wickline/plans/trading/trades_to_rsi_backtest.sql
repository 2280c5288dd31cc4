-- uses: rsi_positions
WITH factors AS (
    SELECT *, coalesce(pow(close / lag(close) OVER w, lag(signal) OVER w), 1) AS factor
    FROM rsi_positions
    WHERE source = 'trades'
    WINDOW w AS (PARTITION BY symbol ORDER BY datetime)
), grown AS (
    SELECT *, 10000 * product(factor) OVER (PARTITION BY symbol ORDER BY datetime) AS balance FROM factors
)
SELECT symbol, count(*) AS bars, count(*) FILTER (signal = 1) AS long_bars, count(*) FILTER (signal = -1) AS short_bars,
    round_even(arg_max(balance, datetime), 2) AS final_balance,
    round_even(100 * min(balance / peak - 1), 2) AS max_drawdown_pct
FROM (SELECT *, max(balance) OVER (PARTITION BY symbol ORDER BY datetime) AS peak FROM grown)
GROUP BY ALL
