-- uses: prediction_errors
SELECT run_id, symbol, count(*) AS n, avg(miss * miss) AS mse, sqrt(mse) AS rmse,
    if(count(DISTINCT close) > 1, 1 - mse / var_pop(close), NULL) AS r2, 100 * sum(abs(miss)) / sum(close) AS wape_pct
FROM prediction_errors
GROUP BY run_id, symbol
