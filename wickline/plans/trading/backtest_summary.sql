-- uses: equity_curves
SELECT username, model_name, model_version, count(*) AS bars, 10000::DOUBLE AS initial_balance,
    round_even(arg_max(portfolio_value, datetime), 2) AS final_balance,
    round_even(arg_max(portfolio_value, datetime) / 100 - 100, 2) AS total_return_pct
FROM equity_curves
GROUP BY ALL
