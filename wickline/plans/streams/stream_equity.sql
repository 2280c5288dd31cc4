-- uses: equity_curves
SELECT username, model_name, model_version, count(*) AS bars, max(datetime) AS last_datetime,
    arg_max(close, datetime) AS last_close, arg_max(signal, datetime) AS last_signal,
    arg_max(portfolio_value, datetime) AS balance, max(portfolio_value) AS peak, min(drawdown) AS max_drawdown
FROM equity_curves
GROUP BY ALL
