-- uses: bracket_signals, direction_signals
WITH factors AS (
    SELECT *, if(lag(signal) OVER w = 1, close / lag(close) OVER w, 1) AS factor
    FROM (SELECT 'bracket' AS rule, * FROM bracket_signals UNION ALL SELECT 'direction', * FROM direction_signals)
    WHERE close IS NOT NULL
    WINDOW w AS (PARTITION BY run_id, symbol, rule ORDER BY datetime)
), grown AS (
    SELECT *, product(factor) OVER (PARTITION BY run_id, symbol, rule ORDER BY datetime) AS growth FROM factors
)
SELECT run_id, symbol, rule, count(*) AS bars, count(*) FILTER (signal = 1) AS long_bars,
    round_even(10000 * arg_max(growth, datetime), 2) AS final_balance,
    round_even(100 * (arg_max(growth, datetime) - 1), 2) AS total_return_pct,
    round_even(100 * min(growth / peak - 1), 2) AS max_drawdown_pct
FROM (SELECT *, max(growth) OVER (PARTITION BY run_id, symbol, rule ORDER BY datetime) AS peak FROM grown)
GROUP BY ALL
