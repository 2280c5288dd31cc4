-- uses: equity_curves
WITH runs AS (
    SELECT username, model_name, model_version, (avg(bar_return) - 0.01 / 252) * sqrt(252) AS excess,
        stddev_samp(bar_return) AS deviation, stddev_samp(bar_return) FILTER (bar_return < 0) AS downside,
        avg(100 * (bar_return > 0)::INTEGER) AS wins, min(drawdown) AS worst,
        arg_max(portfolio_value, datetime) AS balance
    FROM equity_curves
    GROUP BY ALL
)
SELECT username, model_name, model_version,
    if(deviation >= 1e-12, round_even(excess / deviation, 2), NULL) AS sharpe,
    if(downside >= 1e-12, round_even(excess / downside, 2), NULL) AS sortino,
    round_even(wins, 2) AS win_ratio_pct, round_even(100 * worst, 2) AS max_drawdown_pct,
    round_even(balance / 100 - 100, 2) AS cumulative_return_pct
FROM runs
