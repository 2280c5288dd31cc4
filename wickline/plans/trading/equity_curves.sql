WITH cleaned AS (
    SELECT username, model_name, model_version, datetime, close, if(signal IN (1, -1), signal, 0) AS position
    FROM model_signals
    WHERE datetime IS NOT NULL AND isfinite(close) AND close > 0
    QUALIFY row_number() OVER (PARTITION BY username, model_name, model_version, datetime ORDER BY close, position) = 1
), factors AS (
    SELECT *,
        CASE lag(position) OVER w
            WHEN 1 THEN close / lag(close) OVER w
            WHEN -1 THEN lag(close) OVER w / close
            WHEN 0 THEN 1
        END AS factor
    FROM cleaned
    WINDOW w AS (PARTITION BY username, model_name, model_version ORDER BY datetime)
), grown AS (
    SELECT username, model_name, model_version, datetime, close, position AS signal,
        10000 * product(coalesce(factor, 1))
            OVER (PARTITION BY username, model_name, model_version ORDER BY datetime) AS portfolio_value,
        factor - 1 AS bar_return
    FROM factors
)
SELECT *, max(portfolio_value) OVER (PARTITION BY username, model_name, model_version ORDER BY datetime) AS peak,
    if(portfolio_value / peak - 1 > -1e-9, 0, portfolio_value / peak - 1) AS drawdown
FROM grown
