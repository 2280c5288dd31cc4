-- uses: model_catalog, backtest_summary, risk_metrics
SELECT username, model_name, model_version, symbol, mean_rating, coalesce(bars, 0) AS bars,
    final_balance, total_return_pct, sharpe, sortino, win_ratio_pct, max_drawdown_pct
FROM model_catalog
LEFT JOIN backtest_summary USING (username, model_name, model_version)
LEFT JOIN risk_metrics USING (username, model_name, model_version)
